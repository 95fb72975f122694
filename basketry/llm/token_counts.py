"""Token counts of documents, kept in a store that is keyed by content and tokenizer version.

A count depends only on the text and the tokenizer.  Each text is reduced to
the digest of its normalised content and looked up in the store; only
contents without a stored count are encoded, each once, and appended.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from itertools import chain
from pathlib import Path

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.texts import id_and_text, map_texts, stored
from basketry.llm.tokenizer import WordTokens, cuts_at_spaces, groups, load, words_of

STORE_COLUMNS = "version string, content binary, n_tokens long"


@lru_cache(maxsize=2)
def _word_counts(path: str) -> WordTokens:
    return WordTokens(load(path), lambda _, ids: len(ids))


def _counter(path: str):
    """Called in a task: a function from texts to their numbers of tokens."""
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    if not cuts_at_spaces(load(path)):
        return lambda texts: [len(e.ids) for e in load(path).encode_batch_fast(texts, add_special_tokens=False)]
    counts = _word_counts(path)

    def count(texts: list[str]) -> list[int]:
        totals = []
        for group in groups(texts):
            split = [words_of(t) for t in group]
            counts.learn((w[0] for w in split), chain.from_iterable(w[1:] for w in split))
            totals += [counts.start[first] + sum(map(counts.inner.__getitem__, rest)) for first, *rest in split]
        return totals

    return count


def content_digest(text: Column, collapse_spaces: bool) -> Column:
    """SHA-256 of the normalised text.

    Runs of ASCII white space become one space if the tokenizer drops white
    space anyway; otherwise the text counts as it is.
    """
    if collapse_spaces:
        text = F.regexp_replace(text, r"[ \t\n\x0B\f\r]{2,}|[\t\n\x0B\f\r]", " ")
    return F.unhex(F.sha2(text, 256))


def drops_white_space(path: str) -> bool:
    """Whether the tokenizer gives the same tokens for one white-space character, or several, of any kind."""
    if path.endswith(".model"):
        return False
    tokenizer = load(path)
    one, many = (tokenizer.encode(t, add_special_tokens=False).ids for t in ("a b", "a \t\n\x0b\f\r b"))
    return one == many and cuts_at_spaces(tokenizer)


def _read_store(spark: SparkSession, store: str) -> DataFrame:
    try:
        return spark.read.schema(STORE_COLUMNS).parquet(store)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], STORE_COLUMNS)


def token_counts(docs: DataFrame, tokenizer_path: str, store: str) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every text, without added special tokens.

    ``tokenizer_path`` names a ``.json`` file of the tokenizers library or a
    sentencepiece ``.model`` that every executor can read.  ``store`` is a
    Parquet folder on shared storage; it is created at first use, and each
    run appends the counts of contents that it did not hold.  NULL texts
    count as empty, with no tokens.  Repeated rows, ids or texts each get
    their row; equal contents are encoded once.
    """
    spark = docs.sparkSession
    version = hashlib.sha256(Path(tokenizer_path).read_bytes()).hexdigest()
    rows = id_and_text(docs)
    digest = content_digest(F.col("text"), drops_white_space(tokenizer_path))
    contents = stored(
        rows.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), digest.alias("content")),
        "token_counts",
    )

    known = _read_store(spark, store).where(F.col("version") == version).select("content", "n_tokens")
    misses = (
        rows.select(digest.alias("content"), "text")
        .groupBy("content")
        .agg(F.first("text").alias("text"))
        .join(known, "content", "left_anti")
    )

    def start():
        count = _counter(tokenizer_path)
        return lambda texts: [pa.array(count(texts.to_pylist()), pa.int64())]

    counted = map_texts(misses, "n_tokens long", start)
    counted.select(F.lit(version).alias("version"), "content", "n_tokens").write.mode("append").parquet(store)

    # Of a store that grows with every run, only this run's contents are kept. Two runs may have added the same content; its counts are equal. They are stored before the
    # join, so that Spark can split the join where very many documents have the same content.
    added = _read_store(spark, store).where(F.col("version") == version).join(contents.select("content"), "content", "left_semi")
    counts = stored(added.groupBy("content").agg(F.max("n_tokens").alias("n_tokens")), "token_counts")
    return contents.join(counts, "content").select("doc_id", "n_bytes", "n_tokens")
