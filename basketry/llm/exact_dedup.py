"""Exact deduplication by tree-merging sorted runs of text digests.

Every input partition yields one run: its distinct digests in order, each
with the identifier that stays and the number of copies.  Runs then merge
``fan_in`` at a time, round by round, until one is left.  Each merge keeps
the winning identifier per digest, so no round ever moves more than one row
per digest and run, however many copies a text has.  The winners travel
back along the same runs, which spreads even a text that fills a third of
the table over as many keys as there were partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.texts import ROW_KEY, drop_rows, id_and_text, with_row_key

# Texts count as the same when all three agree.
DIGEST = ["text_digest", "n_bytes", "check"]


def duplicate_groups(docs: DataFrame, keep: str = "largest", fan_in: int = 16) -> DataFrame:
    """Per row of ``docs``: the id that stays of its group of equal texts, and the group's size.

    Returns doc_id, keep_id, group_size, kept and text_sha256.  NULL texts
    equal the empty text; nothing else is normalised.  ``keep`` names which
    id of a group stays, ``largest`` or ``smallest``.  Exactly one row of a
    group is kept, also where rows repeat an id together with its text; a NULL
    id stays only where its group has no other.  An empty table gives an empty
    result.
    """
    return _groups(docs, keep, fan_in).drop(ROW_KEY)


def _groups(docs: DataFrame, keep: str, fan_in: int = 16) -> DataFrame:
    """The rows of :func:`duplicate_groups` with their ``ROW_KEY``."""
    if keep not in ("largest", "smallest"):
        raise ValueError(f"keep must be 'largest' or 'smallest', not {keep!r}")
    pick = F.max if keep == "largest" else F.min
    text = F.col("text")
    entries = (
        id_and_text(with_row_key(docs), also=(ROW_KEY,))
        .select(
            "doc_id",
            ROW_KEY,
            F.unhex(F.sha2(text, 256)).alias("text_digest"),
            F.octet_length(text).alias("n_bytes"),
            F.xxhash64(text).alias("check"),
            F.spark_partition_id().alias("run"),
        )
        .checkpoint()
    )
    # NULL ids sort last for either choice. A struct as the aggregated value makes Spark
    # aggregate by sorting, so that every run is in digest order and merging can spill.
    entry = F.struct((F.col("doc_id").isNull() != F.lit(keep == "largest")).alias("rank"), "doc_id", ROW_KEY)
    first_runs = entries.groupBy("run", *DIGEST).agg(pick(entry).alias("best"), F.count(F.lit(1)).alias("size"))

    merged, runs = first_runs, (entries.agg(F.max("run")).first()[0] or 0) + 1
    while runs > 1:
        merged = (
            merged.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
            .groupBy("run", *DIGEST)
            .agg(pick("best").alias("best"), F.sum("size").alias("size"))
        )
        runs = -(-runs // fan_in)

    winners = merged.select(*DIGEST, "best", F.col("size").alias("group_size"))
    by_run = first_runs.select("run", *DIGEST).join(winners, DIGEST)
    return entries.join(by_run, ["run", *DIGEST]).select(
        ROW_KEY,
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col(ROW_KEY) == F.col(f"best.{ROW_KEY}")).alias("kept"),
        F.lower(F.hex("text_digest")).alias("text_sha256"),
    )


def drop_duplicates(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """One row of each text, with all its columns."""
    return drop_rows(docs, lambda keyed: _groups(keyed, keep).where(~F.col("kept")))
