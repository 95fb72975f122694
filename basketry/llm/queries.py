"""The corpus operators applied to stored tables.

Every function takes ``(spark, folder)``, where the folder holds the tables
``documents``, ``labels``, ``benchmark`` and ``pages``, and returns one row
per document or page (for leaks, per pair found).  Learned models see no row
of the fold that is held out, so scores there show how well they do on new
texts.  Tokenizer files are read from the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import (
    bpe,
    class_model,
    decontaminate,
    exact_dedup,
    language,
    lexical_search,
    pages,
    quality,
    sentence_pieces,
    simhash,
    token_counts,
    toxicity,
)
from basketry.llm.texts import fold, labelled_sample, read_table
from basketry.sources.storage import shared_folder

# Labelled rows that a model is fitted on at most.
QUALITY_SAMPLE, TOXICITY_SAMPLE, LANGUAGE_SAMPLE = 4000, 8000, 1000
# Scores from which a text counts as good, or as toxic.
LEAST_SCORE = 0.7
LONGEST_CONTEXT = 2048


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _with_fold(scored: DataFrame, held_out: F.Column) -> DataFrame:
    scores = [c for c in scored.columns if c != "doc_id"]
    return scored.select("doc_id", held_out.alias("held_out"), *scores)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is good text, from a factorisation machine."""
    docs, held_out = read_table(spark, folder, "documents"), fold("doc_id", 4) == 2
    labels = read_table(spark, folder, "labels").where(~held_out)
    sample = labelled_sample(docs, labels, "quality", QUALITY_SAMPLE, ("n_chars",))
    machine = quality.fit([(text, int(good), (size,)) for text, good, size in sample], metadata=1)
    scored = _with_fold(quality.quality(docs, machine, ["n_chars"]), held_out)
    return scored.withColumn("predicted", (F.col("score") >= LEAST_SCORE).cast("int"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, in one piece or several, with the share covered."""
    return decontaminate.leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document for a lower-casing word BPE, and whether they exceed the context.

    The store lasts: a later run under the same ``spark.checkpoint.dir``
    encodes only texts that no earlier one has seen.
    """
    store = shared_folder(spark, "token_count_store")
    counts = token_counts.token_counts(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), store)
    return counts.withColumn("over_limit", F.col("n_tokens") > LONGEST_CONTEXT)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, from word-by-word labels."""
    docs, held_out = read_table(spark, folder, "documents"), fold("doc_id", 4) == 2
    sample = labelled_sample(docs, docs.where(~held_out), "lang", LANGUAGE_SAMPLE)
    return _with_fold(language.languages(docs, language.fit(sample)), held_out)


def toxicity_lexicon(docs: DataFrame, labels: DataFrame) -> toxicity.Lexicon:
    """The lexicon learned from the labels outside the held-out fold."""
    return toxicity.fit_lexicon(labelled_sample(docs, labels.where(fold("doc_id", 3) != 1), "toxic", TOXICITY_SAMPLE))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, from a weighted lexicon."""
    docs = read_table(spark, folder, "documents")
    lexicon = toxicity_lexicon(docs, read_table(spark, folder, "labels"))
    scored = _with_fold(toxicity.toxicity(docs, lexicon), fold("doc_id", 3) == 1)
    return scored.withColumn("predicted", (F.col("score") >= LEAST_SCORE).cast("int"))


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of the text they decode to."""
    return bpe.encoding_digests(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of each document under a class-based language model."""
    docs = read_table(spark, folder, "documents")
    return class_model.class_model_scores(docs.select("doc_id", "text", (fold("doc_id", 5) == 1).alias("held_out")))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of each web page, and its length in code points."""
    return pages.main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of identical texts, of which the largest id stays."""
    return exact_dedup.duplicate_groups(read_table(spark, folder, "documents"), keep="largest")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near-duplicates."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), width=3, max_distance=3)


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest to each benchmark item by the terms they share."""
    return lexical_search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), limit=10)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text they decode to."""
    return sentence_pieces.encoding_digests(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
