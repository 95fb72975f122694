"""Prepare a corpus for training: filter, deduplicate, decontaminate, tokenize.

``run(spark, folder)`` applies the stages in order to the table ``documents``
in the folder.  Every stage writes its result as Parquet, and the next one
reads it, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.llm import bpe, decontaminate, exact_dedup, simhash, toxicity
from basketry.llm.queries import LEAST_SCORE, tokenizer_file, toxicity_lexicon
from basketry.llm.texts import ROW_KEY, read_table, stored, with_row_key


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose toxicity score is below the threshold."""
    return toxicity.drop_toxic(docs, toxicity_lexicon(docs, read_table(spark, folder, "labels")), LEAST_SCORE)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_duplicates(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs, width=3, max_distance=3)


def drop_leaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents without benchmark items."""
    return decontaminate.drop_leaked(docs, read_table(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's token ids and the text they decode to."""
    return bpe.encode(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_leaked),
    ("bpe", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of every document that all stages keep."""
    # The first stage's result stores the keys by which later stages drop rows.
    docs = with_row_key(read_table(spark, folder, "documents").drop(ROW_KEY))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus_{name}")
    return docs
