"""Sinks round-trip their rows and replace their folders; jobs gate, write and rerun."""

import os

import pytest
from pyspark.sql import functions as F
from basketry.plans.common import load_model
from basketry.plans.jobs import run_gated_batch, run_nightly_batch, run_returns_analysis
from basketry.plans.storage import csv_round_trip, parquet_round_trip, quarantine
from basketry.sources.feeds import ALL_FEEDS, CUSTOMERS, RETURNS, read_deliveries
from basketry.sources.storage import run_folder, write_csv
from tests.compare import assert_same_rows, spark_rows


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_csv_round_trip_keeps_values(spark):
    # Made-up customer rows with padding, quotes, commas, line breaks and non-Latin text.
    rows = [
        ("C1", " 2020-01-01 ", 'Côte d’Ivoire, "north"', " gold ", "a\\\"b@example.com"),
        ("C2", "", "Mexico", "GOLD", "line\nbreak@example.com"),
        ("C3", None, "日本", "silver", "x" * 250),
        ("C4", "n/a", "", None, "back\\slash\\"),
    ]
    df = spark.createDataFrame(rows, CUSTOMERS.raw_schema)
    path = run_folder(spark, "test_csv") + "/customers"
    back = csv_round_trip(spark, df, path)
    expected = [tuple(None if v == "" else v for v in r) for r in rows]
    assert_same_rows(spark_rows(back), expected, "csv")
    assert_same_rows(spark_rows(csv_round_trip(spark, df, path)), expected, "csv rerun")
    header = open(next(os.path.join(_local(path), f) for f in os.listdir(_local(path)) if f.endswith(".csv"))).readline()
    assert header.strip() == ",".join(CUSTOMERS.columns)


def test_deliveries_keep_values_in_their_own_dialects(spark):
    # Made-up claims with the delivery's own delimiter, both quote characters and padding.
    claims = [("R1", "O1", " 2024-01-01 ", "it's | \"broken\"", "1.5"), ("R2", None, "", "'", "-3")]
    options = {"returns": {"sep": "|", "quote": "'"}, "customers": {"sep": ";"}}
    root = run_folder(spark, "test_deliveries")
    for spec in ALL_FEEDS:
        rows = spark.createDataFrame(claims if spec is RETURNS else [], spec.raw_schema)
        write_csv(rows, f"{root}/{spec.label}", options.get(spec.label))
    feeds = read_deliveries(spark, root, options)
    assert_same_rows(spark_rows(feeds.returns), [tuple(v or None for v in r) for r in claims], "returns")
    assert feeds.orders.count() == feeds.customers.count() == feeds.items.count() == 0


def test_partitioned_parquet_replaces_and_keeps_null_partition(spark, small_dir):
    facts = load_model(spark, small_dir).order_facts
    path = run_folder(spark, "test_parquet") + "/facts"
    first = parquet_round_trip(spark, facts, path).count()
    second = parquet_round_trip(spark, facts, path)
    assert first == second.count() == facts.count()
    folders = os.listdir(_local(path))
    assert "order_year=__HIVE_DEFAULT_PARTITION__" in folders
    assert any(f.startswith("order_year=2023") for f in folders)
    assert_same_rows(spark_rows(second), spark_rows(facts), "parquet")


def test_quarantine_folders(spark, odd_dir):
    model = load_model(spark, odd_dir)
    root = run_folder(spark, "test_quarantine")
    counts = {r.feed: r.rows for r in quarantine(model, root).collect()}
    assert counts == {
        "orders": model.rejected_orders.count(),
        "order_items": model.rejected_items.count(),
        "returns": model.rejected_returns.count(),
    }
    assert sorted(os.listdir(_local(root))) == ["order_items", "orders", "returns"]


def test_gated_batch_writes_every_dataset(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    model = load_model(spark, folder)
    root = run_folder(spark, "test_gated")
    counts = {r.dataset: r.rows for r in run_gated_batch(model, root).collect()}
    assert len(counts) == 17
    assert counts["order_facts"] == model.order_facts.count()
    assert counts["refund_anomalies"] == model.refund_anomalies.count()


def test_nightly_batch_rerun_is_stable(spark, small_dir):
    model = load_model(spark, small_dir)
    root = run_folder(spark, "test_nightly")
    first = {r.dataset: r.rows for r in run_nightly_batch(model, root).collect()}
    second = {r.dataset: r.rows for r in run_nightly_batch(model, root).collect()}
    assert first == second and len(first) == 12
    assert first["output/final_parquet"] == model.enriched_lines.count()


def test_returns_analysis_flags(spark, small_dir):
    root = run_folder(spark, "test_returns")
    joined = run_returns_analysis(load_model(spark, small_dir), root)
    bad = joined.where(
        (F.col("refund_exceeds_order") != (F.col("refund_amount") > F.col("net_amount")))
        | (F.col("is_returned") != F.col("return_id").isNotNull())
    )
    assert bad.count() == 0
    assert sorted(os.listdir(_local(root))) == ["return_rate_by_customer", "return_rate_overall", "top_refunds"]
