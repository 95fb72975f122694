"""CSV and Parquet sources and sinks, and the shared work folder of a run.

Every sink replaces its target folder, so a rerun leaves the same contents.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# CSV dialect used for every CSV written and read: RFC 4180 quoting (a quote
# inside a value is doubled), padding kept, and NULL and empty text both
# written as an empty field.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
}


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run, under the session's ``spark.checkpoint.dir``.

    That setting names storage every executor shares, so outputs and
    lineage-cutting tables survive the loss of any one machine.  Nothing in
    it is needed once the run's results have been read, so storage may expire
    such folders; the library deletes none.
    """
    return f"{shared_folder(spark, name)}/{uuid.uuid4().hex}"


def shared_folder(spark: SparkSession, name: str) -> str:
    """The folder of that name that all runs under one ``spark.checkpoint.dir`` share."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at storage all executors share")
    return f"{base.rstrip('/')}/basketry/{name}"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame once to the shared work folder and read it back.

    This cuts its lineage: later steps neither recompute it nor depend on the
    executors that made it.  Parquet takes a fraction of a checkpoint's room,
    as that holds plain rows.
    """
    spark = frame.sparkSession
    path = run_folder(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def _dialect(defaults: dict[str, str], options: Mapping[str, str]) -> dict[str, str]:
    """``options`` over ``defaults``; a quote character given alone is also its own escape."""
    escape = {"escape": options["quote"]} if "quote" in options else {}
    return defaults | escape | dict(options)


def scan_csv(spark: SparkSession, path: str, schema: StructType, options: Mapping[str, str] | None = None) -> DataFrame:
    """Read CSV files with a header under a fixed schema, binding columns by position.

    ``options`` are Spark's CSV reader options, such as ``sep`` and ``quote``.
    Values may hold line breaks, so each file is read by one task; with
    ``multiLine`` set to false, large files are split (see :func:`line_options`).
    """
    return spark.read.schema(schema).options(**_dialect(CSV_READ_OPTIONS, options or {})).csv(path)


def line_options(spark: SparkSession, path: str) -> dict[str, str]:
    """Reader options for the CSV files at ``path``: with ``multiLine`` only if a value holds a line break.

    Then some line has an odd number of quotes.  Files without such a line
    can be split over tasks, which one more pass over them is well worth.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return {"multiLine": str(not spark.read.text(path).where(quotes % 2 == 1).isEmpty()).lower()}


def write_csv(df: DataFrame, path: str, options: Mapping[str, str] | None = None) -> None:
    """Replace ``path`` with CSV files of ``df``, each with a header row.

    With a single column, values are quoted: a NULL would otherwise be a
    blank line, which readers skip.
    """
    quote_all = {"quoteAll": str(len(df.columns) == 1).lower()}
    df.write.mode("overwrite").options(**_dialect(CSV_WRITE_OPTIONS | quote_all, options or {})).csv(path)


def write_partitioned_parquet(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace ``path`` with Parquet files laid out one folder per partition value.

    NULL values get their own folder.  The rebalance hint groups rows by
    partition value so each task writes few files, while adaptive execution
    still splits a partition value that is too large for one task.
    """
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def read_parquet_like(spark: SparkSession, path: str, like: StructType) -> DataFrame:
    """Read a (partitioned) Parquet folder back with the columns and types of ``like``."""
    return spark.read.schema(like).parquet(path).select(*like.fieldNames())


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``df``; other partition folders stay untouched."""
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def row_count(frame: DataFrame, dataset: str) -> DataFrame:
    """One row: dataset name and the frame's row count (an empty frame counts 0)."""
    return frame.agg(F.lit(dataset).alias("dataset"), F.count(F.lit(1)).alias("rows"))
