"""The four raw shop feeds and how each is typed, checked and cleaned.

A :class:`FeedSpec` says everything the conforming operators need to know
about a feed, so one set of operators serves all four feeds.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from basketry.sources.storage import scan_csv


@dataclass(frozen=True)
class FeedSpec:
    """Columns and cleaning rules of one raw feed.

    table: file stem of the stored feed; label: short name used in reports;
    columns: all columns in file order, all text on arrival;
    key: the column that should identify a row;
    doubles / wholes: columns typed as double / int by lenient parsing;
    dates: columns parsed as days after deduplication;
    lower: columns lower-cased during cleaning;
    reject_if_null: a typed row is reported as a reject when any is NULL;
    require: a cleaned row is dropped when any is NULL;
    zero_if_null: cleaned NULLs become 0;
    negative_flag: (source column, flag column) marking values below zero.
    """

    table: str
    label: str
    columns: tuple[str, ...]
    key: str
    doubles: tuple[str, ...] = ()
    wholes: tuple[str, ...] = ()
    dates: tuple[str, ...] = ()
    lower: tuple[str, ...] = ()
    reject_if_null: tuple[str, ...] = ()
    require: tuple[str, ...] = ()
    zero_if_null: tuple[str, ...] = ()
    negative_flag: tuple[str, str] | None = None

    @property
    def raw_schema(self) -> StructType:
        """Every column as nullable text, in file order."""
        return StructType([StructField(c, StringType(), True) for c in self.columns])


ORDERS = FeedSpec(
    table="order_feed",
    label="orders",
    columns=("order_id", "customer_id", "order_date", "status", "total_amount", "discount_pct"),
    key="order_id",
    doubles=("total_amount", "discount_pct"),
    dates=("order_date",),
    reject_if_null=("customer_id", "total_amount"),
    require=("order_id", "customer_id"),
    zero_if_null=("discount_pct",),
    negative_flag=("total_amount", "is_negative_amount"),
)

CUSTOMERS = FeedSpec(
    table="customer_feed",
    label="customers",
    columns=("customer_id", "signup_date", "country", "customer_tier", "email"),
    key="customer_id",
    dates=("signup_date",),
    lower=("customer_tier",),
)

ITEMS = FeedSpec(
    table="order_item_feed",
    label="order_items",
    columns=("item_id", "order_id", "product_id", "quantity", "unit_price", "category"),
    key="item_id",
    doubles=("unit_price",),
    wholes=("quantity",),
    reject_if_null=("quantity", "unit_price"),
)

RETURNS = FeedSpec(
    table="return_feed",
    label="returns",
    columns=("return_id", "order_id", "return_date", "reason", "refund_amount"),
    key="return_id",
    doubles=("refund_amount",),
    dates=("return_date",),
    reject_if_null=("refund_amount",),
)

ALL_FEEDS = (ORDERS, CUSTOMERS, ITEMS, RETURNS)


class Feeds(NamedTuple):
    """The four raw feeds as text DataFrames."""

    orders: DataFrame
    customers: DataFrame
    items: DataFrame
    returns: DataFrame


def feed_path(folder: str, spec: FeedSpec) -> str:
    return f"{folder.rstrip('/')}/{spec.table}.parquet"


def read_feed(spark: SparkSession, folder: str, spec: FeedSpec) -> DataFrame:
    """Read one stored feed under its all-text schema."""
    return spark.read.schema(spec.raw_schema).parquet(feed_path(folder, spec))


def read_feeds(spark: SparkSession, folder: str) -> Feeds:
    """Read all four stored feeds of a folder."""
    return Feeds(*(read_feed(spark, folder, spec) for spec in ALL_FEEDS))


def read_deliveries(spark: SparkSession, root: str, options: Mapping[str, Mapping[str, str]] | None = None) -> Feeds:
    """Read all four feeds from folders of CSV files, ``root/<label>`` each (``orders``, ``order_items``, ...).

    ``options`` holds CSV reader options per label.  Large files are split
    over tasks, so a value cannot hold a line break unless the feed's options
    set ``multiLine``.
    """
    options = options or {}
    return Feeds(
        *(
            scan_csv(spark, f"{root.rstrip('/')}/{s.label}", s.raw_schema, {"multiLine": "false", **options.get(s.label, {})})
            for s in ALL_FEEDS
        )
    )
