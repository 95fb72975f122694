"""Streaming jobs resume from their checkpoints without losing or repeating rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketry.streaming import waiting
from basketry.streaming.io import stream_files
from basketry.plans.analytics import DAILY_REVENUE_SQL
from basketry.plans.common import load_model
from basketry.sources.feeds import ITEMS, ORDERS, read_feed
from basketry.sources.storage import run_folder
from basketry.streaming import queries as streaming
from tests.compare import assert_same_rows, duck_rows, spark_rows


def _land(spark, folder, spec, landing, parts, shard_range):
    """Write shards of a stored feed as separate files into a landing folder (arrival batches)."""
    raw = read_feed(spark, folder, spec).withColumn("_shard", F.pmod(F.xxhash64(*spec.columns), F.lit(parts)))
    for shard in shard_range:
        raw.where(F.col("_shard") == shard).drop("_shard").coalesce(1).write.mode("overwrite").parquet(
            f"{landing}/shard={shard}"
        )


@pytest.fixture()
def landing(spark):
    return run_folder(spark, "test_landing")


def test_ingest_resumes_without_loss_or_repeats(spark, odd_dir, landing):
    root = run_folder(spark, "test_ingest")
    orders, items = f"{landing}/orders", f"{landing}/items"
    _land(spark, odd_dir, ORDERS, orders, 4, range(0, 2))
    _land(spark, odd_dir, ITEMS, items, 4, range(0, 2))
    streaming.ingest_orders_and_items(spark, orders, items, root, max_files_per_trigger=1).collect()
    _land(spark, odd_dir, ORDERS, orders, 4, range(2, 4))
    _land(spark, odd_dir, ITEMS, items, 4, range(2, 4))
    streaming.ingest_orders_and_items(spark, orders, items, root, max_files_per_trigger=1).collect()
    counts = {r.sink: r.rows for r in streaming.ingest_orders_and_items(spark, orders, items, root).collect()}
    model = load_model(spark, odd_dir)
    assert counts == {
        "rejected_orders": model.rejected_orders.count(),
        "cleaned_orders": model.cleaned_orders.count(),
        "rejected_items": model.rejected_items.count(),
        "cleaned_items": model.cleaned_items.count(),
    }
    cleaned = spark.read.parquet(f"{root}/cleaned_orders")
    assert_same_rows(spark_rows(cleaned), spark_rows(model.cleaned_orders), "cleaned orders")


def test_daily_revenue_counts_late_rows_once(spark, odd_dir, duck_odd, landing):
    root = run_folder(spark, "test_daily")
    orders = f"{landing}/orders"
    _land(spark, odd_dir, ORDERS, orders, 3, range(0, 2))
    streaming.keep_daily_revenue(spark, orders, root, max_files_per_trigger=1).collect()
    _land(spark, odd_dir, ORDERS, orders, 3, range(2, 3))
    streaming.keep_daily_revenue(spark, orders, root).collect()
    final = streaming.keep_daily_revenue(spark, orders, root)
    assert_same_rows(spark_rows(final), duck_rows(duck_odd, DAILY_REVENUE_SQL), "daily revenue")


def test_order_dedup_across_restarts(spark, odd_dir, duck_odd, landing):
    root = run_folder(spark, "test_dedup")
    orders = f"{landing}/orders"
    _land(spark, odd_dir, ORDERS, orders, 3, range(0, 1))
    streaming.forward_order_keys(spark, orders, root).collect()
    _land(spark, odd_dir, ORDERS, orders, 3, range(1, 3))
    final = streaming.forward_order_keys(spark, orders, root, max_files_per_trigger=1)
    assert_same_rows(spark_rows(final), duck_rows(duck_odd, streaming.STREAMING_ORDER_DEDUP_SQL), "dedup")


def test_sessions_merge_when_a_late_order_bridges_them(spark, landing):
    root = run_folder(spark, "test_sessions")
    source = f"{landing}/orders"
    # Made-up orders: two sessions 20 days apart, then a late order in between joins them.
    first = [("O1", "C1", "2024-01-01", "shipped", "10", "0"), ("O2", "C1", "2024-01-21", "shipped", "10", "0")]
    late = [("O3", "C1", "2024-01-11", "shipped", "10", "0")]
    spark.createDataFrame(first, ORDERS.raw_schema).coalesce(1).write.parquet(f"{source}/batch=a")
    sessions = streaming.keep_purchase_sessions(spark, source, root).collect()
    assert sorted((r.session_start.isoformat(), r.orders) for r in sessions) == [("2024-01-01", 1), ("2024-01-21", 1)]
    spark.createDataFrame(late, ORDERS.raw_schema).coalesce(1).write.parquet(f"{source}/batch=b")
    merged = streaming.keep_purchase_sessions(spark, source, root).collect()
    assert [(r.session_start.isoformat(), r.session_end.isoformat(), r.orders) for r in merged] == [
        ("2024-01-01", "2024-01-21", 3)
    ]


def test_sessions_count_an_order_seen_on_two_days_once(spark, landing):
    root = run_folder(spark, "test_session_orders")
    source = f"{landing}/orders"
    # Made-up orders: O1 arrives again dated five days later (same session), O2 again 30 days
    # later (its own session), and O3 repeats exactly.
    rows = [
        ("O1", "C1", "2024-01-01", "shipped", "10", "0"),
        ("O1", "C1", "2024-01-06", "returned", "10", "0"),
        ("O2", "C1", "2024-01-03", "shipped", "20", "0"),
        ("O2", "C1", "2024-02-02", "shipped", "20", "0"),
        ("O3", "C1", "2024-01-04", "shipped", "30", "0"),
        ("O3", "C1", "2024-01-04", "shipped", "30", "0"),
    ]
    spark.createDataFrame(rows[:3], ORDERS.raw_schema).coalesce(1).write.parquet(f"{source}/batch=a")
    streaming.keep_purchase_sessions(spark, source, root).collect()
    spark.createDataFrame(rows[3:], ORDERS.raw_schema).coalesce(1).write.parquet(f"{source}/batch=b")
    sessions = streaming.keep_purchase_sessions(spark, source, root).collect()
    assert sorted((r.session_start.isoformat(), r.session_end.isoformat(), r.orders) for r in sessions) == [
        ("2024-01-01", "2024-01-06", 3),
        ("2024-02-02", "2024-02-02", 1),
    ]


def test_late_orders_beyond_the_allowed_lateness_are_dropped(spark, landing):
    root = run_folder(spark, "test_late")
    source = f"{landing}/orders"
    # Made-up arrivals: O1 repeats, O3 comes 60 days late, and O4 exactly as late as allowed.
    batches = [
        [(1, dt.date(2024, 1, 1), "O1", "C1", "2024-01-01", "shipped", "10", "0")],
        [
            (2, dt.date(2024, 1, 2), "O1", "C1", "2024-01-01", "shipped", "10", "0"),
            (3, dt.date(2024, 3, 1), "O2", "C1", "2024-03-01", "shipped", "10", "0"),
        ],
        [
            (4, dt.date(2024, 3, 1), "O3", "C2", "2024-01-01", "shipped", "10", "0"),
            (5, dt.date(2024, 3, 2), "O4", "C2", "2024-02-01", "shipped", "10", "0"),
        ],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, streaming.ARRIVALS).coalesce(1).write.parquet(f"{source}/batch={i}")
    counts = streaming.count_orders_dropping_late(spark, source, root, allowed_lateness_days=30, max_files_per_trigger=1)
    got = {r.order_date.isoformat(): r.orders for r in counts.collect()}
    assert got == {"2024-01-01": 1, "2024-03-01": 1, "2024-02-01": 1}


def test_weekly_windows_are_kept_on_disk(spark, small_dir):
    root, setting = run_folder(spark, "test_weekly_state"), "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    streaming.keep_weekly_orders(spark, streaming._source(small_dir, ORDERS), root)
    offsets = spark.read.text(f"{root}/_checkpoints/weekly/offsets")
    assert not offsets.where(F.col("value").contains("RocksDBStateStoreProvider")).isEmpty()
    assert spark.conf.get(setting) == before


def test_customers_of_one_group_lapse_on_their_own(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(waiting, "CUSTOMER_GROUPS", 1)
    day = dt.date(2024, 1, 1)
    rows = [("a", "o1", "2024-01-01", day), ("b", "o2", "2024-01-02", day + dt.timedelta(1)), ("a", "o3", "2024-05-01", dt.date(2024, 5, 1)),
            ("b", None, "2024-03-01", dt.date(2024, 3, 1)), (None, None, None, dt.date(2024, 9, 1))]
    arrivals = spark.createDataFrame(rows, "customer_id string, order_id string, order_date string, arrived_on date")
    arrivals.write.parquet(f"{tmp_path}/arrivals")
    found = waiting.report_lapsed(stream_files(spark, f"{tmp_path}/arrivals", arrivals.schema), str(tmp_path))
    assert sorted((r.customer_id, str(r.lapsed_on), str(r.last_order_date)) for r in found.collect()) == [
        ("a", "2024-03-31", "2024-01-01"), ("b", "2024-04-01", "2024-01-02")]
