"""Typing, reject reporting and cleaning of raw feeds, driven by a FeedSpec.

All operators are lazy DataFrame → DataFrame functions.  Rejects are copied
aside, not removed: cleaning decides on its own which rows it drops.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions import parse_day, parse_double, parse_whole
from basketry.sources.feeds import FeedSpec


def typed(raw: DataFrame, spec: FeedSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """Numbers typed by lenient parsing; other columns, dates included, stay text.

    ``keep`` names columns besides the feed's own that come first, unchanged.
    """
    cols = [F.col(c) for c in keep]
    for c in spec.columns:
        if c in spec.doubles:
            cols.append(parse_double(c).alias(c))
        elif c in spec.wholes:
            cols.append(parse_whole(c).alias(c))
        else:
            cols.append(F.col(c))
    return raw.select(*cols)


def rejected(typed_rows: DataFrame, spec: FeedSpec) -> DataFrame:
    """Typed rows missing a required value, repeats kept."""
    if not spec.reject_if_null:
        return typed_rows.limit(0)
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in spec.reject_if_null])
    return typed_rows.where(missing)


def normalise_rows(rows: DataFrame, spec: FeedSpec) -> DataFrame:
    """Row-wise cleaning steps that follow deduplication."""
    replaced = {}
    for c in spec.dates:
        replaced[c] = parse_day(c)
    for c in spec.lower:
        replaced[c] = F.lower(F.col(c))
    out = rows.withColumns(replaced) if replaced else rows
    if spec.require:
        out = out.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in spec.require]))
    if spec.zero_if_null:
        out = out.withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in spec.zero_if_null})
    if spec.negative_flag:
        source, flag = spec.negative_flag
        out = out.withColumn(flag, F.coalesce(F.col(source) < 0, F.lit(False)))
    return out


def cleaned(typed_rows: DataFrame, spec: FeedSpec) -> DataFrame:
    """Exact repeats removed, then dates parsed, keys required, defaults and flags added.

    Deduplication compares typed rows, so '100.5' and '100.50' merge while
    two spellings of one date stay apart; rows equal only after cleaning
    therefore repeat in the output.
    """
    return normalise_rows(typed_rows.dropDuplicates(), spec)


def cleaned_set(typed_rows: DataFrame, spec: FeedSpec) -> DataFrame:
    """Each distinct cleaned row once.

    Equal as a set to ``cleaned(...).distinct()`` but with a single shuffle:
    the row-wise steps run first and one deduplication follows.
    """
    return normalise_rows(typed_rows, spec).dropDuplicates()


def exact_dedup(rows: DataFrame) -> DataFrame:
    """Each distinct row once, every column compared, NULL equal to NULL."""
    return rows.dropDuplicates()


def multi_format_dates(raw_orders: DataFrame, column: str = "order_date") -> DataFrame:
    """Raw day text beside its parsed date, one row per input row."""
    return raw_orders.select(F.col(column).alias(f"{column}_text"), parse_day(column).alias(column))


def required_keys(typed_orders: DataFrame, spec: FeedSpec) -> DataFrame:
    """Typed rows whose required keys are all present, repeats kept."""
    return typed_orders.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in spec.require]))


def negative_amount_flag(typed_orders: DataFrame) -> DataFrame:
    """order_id and total with a flag for totals below zero; NULL and NaN are not negative."""
    return typed_orders.select(
        "order_id",
        "total_amount",
        F.coalesce(F.col("total_amount") < 0, F.lit(False)).alias("is_negative_amount"),
    )
