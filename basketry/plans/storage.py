"""Entry points that write datasets and report what the written folders hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.facts import OrderModel
from basketry.plans.common import load_model, with_feeds
from basketry.sources.feeds import CUSTOMERS, ITEMS, ORDERS, RETURNS, FeedSpec, read_feed
from basketry.sources.storage import (
    read_parquet_like,
    run_folder,
    line_options,
    scan_csv,
    write_csv,
    write_partitioned_parquet,
)
from basketry.operators import conform

CALENDAR_PARTITIONS = ("order_year", "order_month")


def csv_round_trip(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV to ``path`` (replacing it) and read it back under its schema."""
    write_csv(df, path)
    return scan_csv(spark, path, df.schema)


def parquet_round_trip(spark: SparkSession, df: DataFrame, path: str, partition_by=CALENDAR_PARTITIONS) -> DataFrame:
    """Write ``df`` as partitioned Parquet to ``path`` (replacing it) and read it back."""
    write_partitioned_parquet(df, path, partition_by)
    return read_parquet_like(spark, path, df.schema)


def csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The customer feed written as CSV and read back, values unchanged."""
    raw = read_feed(spark, folder, CUSTOMERS)
    return csv_round_trip(spark, raw, f"{run_folder(spark, 'csv_sink')}/customers")


CSV_SINK_SQL = """
SELECT nullif(customer_id, '') AS customer_id, nullif(signup_date, '') AS signup_date,
       nullif(country, '') AS country, nullif(customer_tier, '') AS customer_tier, nullif(email, '') AS email
FROM customer_feed
"""


def parquet_partitioned_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Order facts written as Parquet partitioned by year and month, read back."""
    facts = load_model(spark, folder).order_facts
    return parquet_round_trip(spark, facts, f"{run_folder(spark, 'parquet_partitioned_sink')}/order_facts")


PARQUET_PARTITIONED_SINK_SQL = with_feeds("SELECT * FROM order_facts")


def write_rejects(rejects: dict[str, DataFrame], root: str) -> DataFrame:
    """Write each feed's rejects as CSV to ``root/<feed>`` and count what each folder holds."""
    spark = next(iter(rejects.values())).sparkSession
    counts = []
    for feed, frame in rejects.items():
        path = f"{root}/{feed}"
        write_csv(frame, path)
        back = scan_csv(spark, path, frame.schema)
        counts.append(back.agg(F.lit(feed).alias("feed"), F.count(F.lit(1)).alias("rows")))
    return reduce(DataFrame.unionByName, counts)


def quarantine(model: OrderModel, root: str) -> DataFrame:
    """Send the rejected orders, items and returns to their own folders under ``root``."""
    return write_rejects(
        {
            "orders": model.rejected_orders,
            "order_items": model.rejected_items,
            "returns": model.rejected_returns,
        },
        root,
    )


def quarantine_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Rows held by each reject folder after quarantining the three typed feeds."""
    return quarantine(load_model(spark, folder), run_folder(spark, "quarantine_sink"))


QUARANTINE_SINK_SQL = with_feeds(
    """
SELECT 'orders' AS feed, count(*) AS rows FROM typed_orders WHERE customer_id IS NULL OR total_amount IS NULL
UNION ALL
SELECT 'order_items', count(*) FROM typed_items WHERE quantity IS NULL OR unit_price IS NULL
UNION ALL
SELECT 'returns', count(*) FROM typed_returns WHERE refund_amount IS NULL
"""
)


def partition_sizes(stored: DataFrame) -> DataFrame:
    """Rows per (order_year, order_month) partition of a stored fact table."""
    return stored.groupBy(*CALENDAR_PARTITIONS).agg(F.count(F.lit(1)).alias("rows"))


def write_enriched_facts(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Store enriched lines partitioned by year and month; report each partition's size."""
    return partition_sizes(parquet_round_trip(spark, lines, path))


def enriched_fact_write(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per partition of the enriched lines written as partitioned Parquet."""
    lines = load_model(spark, folder).enriched_lines
    return write_enriched_facts(spark, lines, f"{run_folder(spark, 'enriched_fact_write')}/final_parquet")


ENRICHED_FACT_WRITE_SQL = with_feeds(
    "SELECT order_year, order_month, count(*) AS rows FROM enriched_lines GROUP BY order_year, order_month"
)


def ingest_csv_feeds(spark: SparkSession, csv_root: str, reject_root: str) -> DataFrame:
    """Read the four feeds from ``csv_root/<table>`` under all-text schemas, type
    their numbers and quarantine rejects under ``reject_root/<feed>``.

    Returns one row per feed: rows read and rows written to its reject folder.
    """
    specs: tuple[FeedSpec, ...] = (ORDERS, CUSTOMERS, ITEMS, RETURNS)
    parts = []
    for spec in specs:
        source = f"{csv_root}/{spec.table}"
        raw = scan_csv(spark, source, spec.raw_schema, line_options(spark, source))
        typed_rows = conform.typed(raw, spec)
        marks = raw.select(F.lit(1).alias("_read"), F.lit(0).alias("_rejected"))
        if spec.reject_if_null:
            path = f"{reject_root}/{spec.label}"
            write_csv(conform.rejected(typed_rows, spec), path)
            back = scan_csv(spark, path, typed_rows.schema)
            marks = marks.unionByName(back.select(F.lit(0).alias("_read"), F.lit(1).alias("_rejected")))
        parts.append(
            marks.agg(
                F.lit(spec.label).alias("feed"),
                F.coalesce(F.sum("_read"), F.lit(0)).cast("long").alias("rows_read"),
                F.coalesce(F.sum("_rejected"), F.lit(0)).cast("long").alias("rows_rejected"),
            )
        )
    return reduce(DataFrame.unionByName, parts)
