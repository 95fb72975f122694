"""Streaming versions of the order jobs.

Each job reads raw feed files as an unbounded stream, keeps its running
state (seen rows, open aggregates, sessions) in a checkpoint under its work
folder, and writes through exactly-once sinks.  The library functions take
the stream sources and a work folder; calling one again with the same folder
resumes from the checkpoint, processing only input that arrived since, and
returns the current result.

Repeats are dropped with streaming deduplication, whose state holds every
distinct row seen so far: late rows may arrive hundreds of days after their
date, so no watermark can bound that state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from basketry.functions import net_amount
from basketry.operators import conform
from basketry.operators.history import dated_arrivals
from basketry.plans.common import load_model, sql_label, with_feeds
from basketry.plans.analytics import DAILY_REVENUE_SQL
from basketry.plans.facts import REFUND_ANOMALIES_SQL
from basketry.plans.history import DATED_ARRIVALS_SQL
from basketry.sources.feeds import ITEMS, ORDERS, RETURNS, feed_path
from basketry.sources.storage import run_folder
from basketry.streaming.io import (
    append_files,
    changelog,
    current_values,
    read_output,
    single_file_source,
    snapshot,
    state_on_disk,
    stream_feed,
    stream_files,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


def _cleaned_order_rows(stream: DataFrame) -> DataFrame:
    """Row-wise order cleaning (dates, keys, defaults, flag); no deduplication."""
    return conform.normalise_rows(conform.typed(stream, ORDERS), ORDERS)


def _source(folder: str, spec) -> str:
    return single_file_source(feed_path(folder, spec))


# ---------------------------------------------------------------- ingest


def ingest_orders_and_items(
    spark: SparkSession, order_source: str, item_source: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the order and item feeds into cleaned and reject tables under ``root``.

    Returns one row per sink with its current row count.
    """
    sinks = []
    for spec, source, label in ((ORDERS, order_source, "orders"), (ITEMS, item_source, "items")):
        typed_rows = conform.typed(stream_feed(spark, source, spec, max_files_per_trigger), spec)
        rejects = conform.rejected(typed_rows, spec)
        cleaned = conform.cleaned(typed_rows, spec)
        for name, frame in ((f"rejected_{label}", rejects), (f"cleaned_{label}", cleaned)):
            append_files(frame, f"{root}/{name}", f"{root}/_checkpoints/{name}")
            sinks.append((name, frame.schema))
    counts = [
        read_output(spark, f"{root}/{name}", schema).agg(F.lit(name).alias("sink"), F.count(F.lit(1)).alias("rows"))
        for name, schema in sinks
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def streaming_order_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Order and item feeds streamed into cleaned and quarantine tables."""
    root = run_folder(spark, "streaming_order_ingest")
    return ingest_orders_and_items(spark, _source(folder, ORDERS), _source(folder, ITEMS), root)


STREAMING_ORDER_INGEST_SQL = with_feeds(
    """
SELECT 'rejected_orders' AS sink, count(*) AS rows FROM typed_orders
WHERE customer_id IS NULL OR total_amount IS NULL
UNION ALL SELECT 'cleaned_orders', count(*) FROM cleaned_orders
UNION ALL SELECT 'rejected_items', count(*) FROM typed_items WHERE quantity IS NULL OR unit_price IS NULL
UNION ALL SELECT 'cleaned_items', count(*) FROM cleaned_items
"""
)


# ---------------------------------------------------------------- refund monitor

ANOMALY_COLUMNS = ("return_id", "order_id", "customer_id", "return_date", "refund_amount", "net_amount")


def monitor_refunds(
    spark: SparkSession, return_source: str, facts: DataFrame, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Emit each claim refunding more than its order's net amount as claims stream in.

    ``facts`` is the fixed order lookup; it is checkpointed once so every
    micro-batch joins against stored rows instead of recomputing them.
    """
    lookup = facts.select("order_id", "customer_id", "net_amount").checkpoint()
    claims = conform.normalise_rows(
        conform.typed(stream_feed(spark, return_source, RETURNS, max_files_per_trigger), RETURNS), RETURNS
    )
    flagged = (
        claims.join(lookup, "order_id")
        .where(F.col("refund_amount") > F.col("net_amount"))
        .select(*ANOMALY_COLUMNS)
        .dropDuplicates()
    )
    append_files(flagged, f"{root}/anomalies", f"{root}/_checkpoints/anomalies")
    return read_output(spark, f"{root}/anomalies", flagged.schema)


def streaming_refund_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Refund anomalies emitted from the streamed return feed."""
    root = run_folder(spark, "streaming_refund_monitor")
    facts = load_model(spark, folder).order_facts
    return monitor_refunds(spark, _source(folder, RETURNS), facts, root)


STREAMING_REFUND_MONITOR_SQL = REFUND_ANOMALIES_SQL


# ---------------------------------------------------------------- daily revenue

DAILY_SUMS = _schema(("order_date", DateType()), ("gross_revenue", DoubleType()), ("net_revenue", DoubleType()))
DAILY_ORDERS = _schema(("order_date", DateType()), ("orders", LongType()))


def keep_daily_revenue(
    spark: SparkSession, order_source: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per-day orders, gross and net revenue, updated as (late) orders stream in.

    Two stateful queries share the cleaned stream: one sums amounts over
    distinct cleaned rows, one counts distinct order ids per day.
    """
    dated = _cleaned_order_rows(stream_feed(spark, order_source, ORDERS, max_files_per_trigger)).where(
        F.col("order_date").isNotNull()
    )
    sums = dated.dropDuplicates().groupBy("order_date").agg(
        F.sum("total_amount").alias("gross_revenue"), F.sum(net_amount()).alias("net_revenue")
    )
    counts = dated.select("order_date", "order_id").dropDuplicates().groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders")
    )
    changelog(sums, f"{root}/sums", f"{root}/_checkpoints/sums")
    changelog(counts, f"{root}/orders", f"{root}/_checkpoints/orders")
    day_sums = current_values(spark, f"{root}/sums", DAILY_SUMS, ["order_date"])
    day_orders = current_values(spark, f"{root}/orders", DAILY_ORDERS, ["order_date"])
    return day_orders.join(day_sums, "order_date").select("order_date", "orders", "gross_revenue", "net_revenue")


def streaming_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Daily order counts and revenue kept current over the streamed order feed."""
    return keep_daily_revenue(spark, _source(folder, ORDERS), run_folder(spark, "streaming_daily_revenue"))


STREAMING_DAILY_REVENUE_SQL = DAILY_REVENUE_SQL


# ---------------------------------------------------------------- order key dedup

KEY_COUNT = _schema(("order_id", StringType()), ("n", LongType()))


def forward_order_keys(
    spark: SparkSession, order_source: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Forward each order key once; count its arrivals and distinct typed versions."""
    typed_rows = conform.typed(stream_feed(spark, order_source, ORDERS, max_files_per_trigger), ORDERS).where(
        F.col("order_id").isNotNull()
    )
    forwarded = typed_rows.dropDuplicates(["order_id"])
    arrivals = typed_rows.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    versions = typed_rows.dropDuplicates().groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    append_files(forwarded, f"{root}/forwarded", f"{root}/_checkpoints/forwarded")
    changelog(arrivals, f"{root}/arrivals", f"{root}/_checkpoints/arrivals")
    changelog(versions, f"{root}/versions", f"{root}/_checkpoints/versions")
    keys = read_output(spark, f"{root}/forwarded", forwarded.schema).select("order_id")
    arrived = current_values(spark, f"{root}/arrivals", KEY_COUNT, ["order_id"]).withColumnRenamed("n", "arrivals")
    versioned = current_values(spark, f"{root}/versions", KEY_COUNT, ["order_id"]).withColumnRenamed("n", "versions")
    return keys.join(arrived, "order_id").join(versioned, "order_id").select("order_id", "arrivals", "versions")


def streaming_order_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Order keys forwarded once from the streamed order feed, with arrival and version counts."""
    return forward_order_keys(spark, _source(folder, ORDERS), run_folder(spark, "streaming_order_dedup"))


STREAMING_ORDER_DEDUP_SQL = with_feeds(
    """
SELECT order_id, sum(n) AS arrivals, count(*) AS versions
FROM (SELECT *, count(*) AS n FROM typed_orders WHERE order_id IS NOT NULL GROUP BY ALL)
GROUP BY order_id
"""
)


# ---------------------------------------------------------------- weekly orders

WEEKLY = _schema(("customer_id", StringType()), ("window_start", DateType()), ("orders", LongType()))


def keep_weekly_orders(
    spark: SparkSession, order_source: str, root: str, days: int = 7, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Distinct orders per customer in ``days``-day windows starting on every date.

    Each dated order is placed in the windows that contain it, so counting
    is a plain keyed aggregation; deduplicating (customer, window, order)
    makes the count distinct across batches.  That state has a row for each
    order and window, so it is kept on disk.
    """
    dated = _cleaned_order_rows(stream_feed(spark, order_source, ORDERS, max_files_per_trigger)).where(
        F.col("order_date").isNotNull()
    )
    placed = dated.select(
        "customer_id",
        "order_id",
        F.explode(F.sequence(F.date_sub("order_date", days - 1), F.col("order_date"))).alias("window_start"),
    ).dropDuplicates(["customer_id", "window_start", "order_id"])
    weekly = placed.groupBy("customer_id", "window_start").agg(F.count(F.lit(1)).alias("orders"))
    with state_on_disk(spark):
        changelog(weekly, f"{root}/weekly", f"{root}/_checkpoints/weekly")
    return current_values(spark, f"{root}/weekly", WEEKLY, ["customer_id", "window_start"])


def streaming_weekly_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Per-customer order counts in sliding seven-day windows over the streamed order feed."""
    return keep_weekly_orders(spark, _source(folder, ORDERS), run_folder(spark, "streaming_weekly_orders"))


STREAMING_WEEKLY_ORDERS_SQL = with_feeds(
    """
SELECT customer_id, CAST(order_date - CAST(k AS INTEGER) AS DATE) AS window_start, count(DISTINCT order_id) AS orders
FROM cleaned_orders, range(0, 7) t(k)
WHERE order_date IS NOT NULL
GROUP BY ALL
"""
)


# ---------------------------------------------------------------- purchase sessions

SESSIONS = _schema(
    ("customer_id", StringType()), ("session_start", DateType()), ("session_end", DateType()), ("orders", LongType())
)
SESSION_VISITS = _schema(
    ("customer_id", StringType()), ("session_start", DateType()), ("session_end", DateType()), ("visits", LongType())
)
ORDER_DAYS = _schema(("customer_id", StringType()), ("order_id", StringType()), ("dates", ArrayType(DateType())))


def keep_purchase_sessions(
    spark: SparkSession, order_source: str, root: str, gap_days: int = 14, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Buying sessions per customer: dates at most ``gap_days`` − 1 apart chain into one session.

    Spark's session windows merge open sessions when a late order bridges
    them.  Orders sit at midnight, so a gap of half a day less than
    ``gap_days`` separates dates exactly ``gap_days`` apart whether or not
    touching sessions merge.

    No state holds a session's order ids: a reseller that orders every week
    has one session as long as the feed.  The session stream counts distinct
    (order, day) visits, and a second stream keeps, per order seen on more
    than one day, its few distinct days; reading the result subtracts the
    extra days an order has within one session.
    """
    dated = _cleaned_order_rows(stream_feed(spark, order_source, ORDERS, max_files_per_trigger)).where(
        F.col("order_date").isNotNull()
    )
    visits = dated.select("customer_id", "order_id", "order_date").dropDuplicates()
    sessions = (
        visits.groupBy(
            "customer_id", F.session_window(F.col("order_date").cast("timestamp_ntz"), f"{gap_days * 24 - 12} hours")
        )
        .agg(
            F.min("order_date").alias("session_start"),
            F.max("order_date").alias("session_end"),
            F.count(F.lit(1)).alias("visits"),
        )
        .select("customer_id", "session_start", "session_end", "visits")
    )
    snapshot(sessions, f"{root}/sessions", f"{root}/_checkpoints/sessions")
    redated = (
        dated.groupBy("customer_id", "order_id")
        .agg(F.collect_set("order_date").alias("dates"))
        .where(F.size("dates") > 1)
    )
    changelog(redated, f"{root}/order_days", f"{root}/_checkpoints/order_days")
    return count_session_orders(
        read_output(spark, f"{root}/sessions", SESSION_VISITS),
        current_values(spark, f"{root}/order_days", ORDER_DAYS, ["customer_id", "order_id"]),
    )


def count_session_orders(sessions: DataFrame, order_days: DataFrame) -> DataFrame:
    """Distinct orders per session: its (order, day) visits less each order's extra days in it."""
    days = order_days.select("customer_id", "order_id", F.explode("dates").alias("order_date"))
    inside = days.join(
        sessions.select("customer_id", "session_start", "session_end"),
        (days.customer_id == sessions.customer_id)
        & days.order_date.between(sessions.session_start, sessions.session_end),
    ).select(days.customer_id, "session_start", "order_id")
    extra = (
        inside.groupBy("customer_id", "session_start", "order_id")
        .agg((F.count(F.lit(1)) - 1).alias("_extra"))
        .groupBy("customer_id", "session_start")
        .agg(F.sum("_extra").alias("_extra"))
    )
    return sessions.join(extra, ["customer_id", "session_start"], "left").select(
        "customer_id",
        "session_start",
        "session_end",
        (F.col("visits") - F.coalesce(F.col("_extra"), F.lit(0))).cast("long").alias("orders"),
    )


def streaming_purchase_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Per-customer buying sessions over the streamed order feed."""
    return keep_purchase_sessions(spark, _source(folder, ORDERS), run_folder(spark, "streaming_purchase_sessions"))


STREAMING_PURCHASE_SESSIONS_SQL = with_feeds(
    """
, d AS (SELECT DISTINCT customer_id, order_date FROM cleaned_orders WHERE order_date IS NOT NULL),
  g AS (SELECT *, CASE WHEN order_date - lag(order_date) OVER w < 14 THEN 0 ELSE 1 END AS starts
        FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY order_date)),
  s AS (SELECT *, sum(starts) OVER (PARTITION BY customer_id ORDER BY order_date) AS session FROM g),
  b AS (SELECT customer_id, session, min(order_date) AS session_start, max(order_date) AS session_end
        FROM s GROUP BY ALL)
SELECT b.customer_id, b.session_start, b.session_end, count(DISTINCT o.order_id) AS orders
FROM b JOIN cleaned_orders o ON o.customer_id = b.customer_id
  AND o.order_date BETWEEN b.session_start AND b.session_end
GROUP BY b.customer_id, b.session_start, b.session_end
"""
)


# ---------------------------------------------------------------- category revenue

CATEGORY_REVENUE = _schema(
    ("order_year", IntegerType()),
    ("order_month", IntegerType()),
    ("category_norm", StringType()),
    ("revenue", DoubleType()),
    ("lines", LongType()),
)


STREAMING_CATEGORY_REVENUE_SQL = with_feeds(
    f"""
, m AS (SELECT DISTINCT order_id, CAST(year(order_date) AS INTEGER) AS order_year,
               CAST(month(order_date) AS INTEGER) AS order_month FROM cleaned_orders)
SELECT m.order_year, m.order_month, {sql_label('i.category')} AS category_norm,
       sum(i.quantity * i.unit_price) AS revenue, count(*) AS lines
FROM cleaned_items i JOIN m ON i.order_id = m.order_id
WHERE i.quantity IS NOT NULL AND i.unit_price IS NOT NULL
GROUP BY ALL
"""
)


# ---------------------------------------------------------------- late order drop

ARRIVALS = StructType(
    [StructField("arrival_id", LongType()), StructField("arrived_on", DateType()), *ORDERS.raw_schema.fields]
)


def count_orders_dropping_late(
    spark: SparkSession,
    arrival_source: str,
    root: str,
    allowed_lateness_days: int = 30,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Orders per day, dropping those that arrive more than ``allowed_lateness_days`` after their date.

    Every row carries its day of arrival, so whether it is late does not
    depend on how the stream is cut into micro-batches or on one misread date
    that would move a watermark ahead.  Repeats of an order count once.
    """
    timely = dated_arrivals(stream_files(spark, arrival_source, ARRIVALS, max_files_per_trigger)).where(
        F.col("arrived_on") <= F.date_add("order_date", allowed_lateness_days)
    )
    counts = timely.select("order_date", "order_id").dropDuplicates().groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders")
    )
    changelog(counts, f"{root}/daily", f"{root}/_checkpoints/daily")
    return current_values(spark, f"{root}/daily", DAILY_ORDERS, ["order_date"])


def streaming_late_order_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per day from the streamed arrivals, those over 30 days late dropped."""
    source = single_file_source(f"{folder.rstrip('/')}/order_arrival_feed.parquet")
    return count_orders_dropping_late(spark, source, run_folder(spark, "streaming_late_order_drop"))


STREAMING_LATE_ORDER_DROP_SQL = f"""
SELECT order_date, count(DISTINCT order_id) AS orders FROM ({DATED_ARRIVALS_SQL})
WHERE arrived_on <= order_date + 30 GROUP BY order_date
"""
