"""Profiles of the raw feeds: column statistics, conflicting keys and label spellings."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions import normalised


def column_profile(table_name: str, raw: DataFrame) -> DataFrame:
    """Per column of a text table: rows, nulls, blanks, distinct values and longest value.

    The columns are unpivoted into (column_name, value) pairs so a single
    aggregation profiles them all.  An empty table still has a row per column.
    """
    columns = raw.sparkSession.createDataFrame([(c,) for c in raw.columns], "column_name string")
    cells = raw.unpivot([], raw.columns, "column_name", "value")
    profile = cells.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.count_if(F.col("value").rlike(r"^\s*\z")).alias("blanks"),
        F.countDistinct("value").alias("distinct_values"),
        F.max(F.char_length("value")).cast("int").alias("max_length"),
    )
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("rows", "nulls", "blanks", "distinct_values")]
    return columns.join(profile, "column_name", "left").select(
        F.lit(table_name).alias("table_name"), "column_name", *counts, "max_length"
    )


def conflicting_keys(feed: str, rows: DataFrame, key: str) -> DataFrame:
    """Keys held by at least two differing rows, with distinct and total row counts.

    Rows are first collapsed to (row, multiplicity), then counted per key,
    so a key with millions of repeats is combined map-side in both steps.
    """
    per_row = rows.where(F.col(key).isNotNull()).groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy(key)
        .agg(F.count(F.lit(1)).alias("distinct_rows"), F.sum("_n").alias("rows"))
        .where(F.col("distinct_rows") >= 2)
        .select(F.lit(feed).alias("feed"), F.col(key).alias("key_value"), "distinct_rows", "rows")
    )


def value_map(sources: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Every distinct raw spelling of each (name, frame, column) with its normalised form and row count.

    Values are counted before normalising, so the label UDF sees each
    spelling once.
    """
    parts = []
    for name, frame, column in sources:
        counts = (
            frame.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("raw_value"))
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        parts.append(
            counts.select(
                F.lit(name).alias("source_column"),
                "raw_value",
                normalised("raw_value").alias("normalised_value"),
                "rows",
            )
        )
    return reduce(DataFrame.unionByName, parts)
