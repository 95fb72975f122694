"""Cases in which a plausible shortcut would give wrong totals, ranks, tables or leftovers (rows made up)."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from basketry.operators.components import connected_components
from basketry.operators.facts import OrderModel
from basketry.operators.history import erased_customers
from basketry.operators.profiles import column_profile
from basketry.plans import history
from basketry.sources.feeds import CUSTOMERS, ITEMS, ORDERS, RETURNS, Feeds
from basketry.sources.storage import run_folder, scan_csv, write_csv


def test_an_order_counts_once_for_a_customer_with_two_records(spark):
    orders = [("O1", "C1", "2024-01-05", "x", "100", "10"), ("O2", "C1", "2024-01-09", "x", "50", None)]
    people = [("C1", "2020-01-01", "Peru", "gold", None), ("C1", "2020-01-01", "Peru", "silver", None)]
    empty = [spark.createDataFrame([], s.raw_schema) for s in (ITEMS, RETURNS)]
    model = OrderModel(
        Feeds(spark.createDataFrame(orders, ORDERS.raw_schema), spark.createDataFrame(people, CUSTOMERS.raw_schema), *empty)
    )
    assert model.order_facts.count() == 4
    spent = model.net_orders.groupBy("customer_id", "order_year", "order_month").agg(F.sum("net_amount")).collect()
    assert [tuple(r) for r in spent] == [("C1", 2024, 1, 140.0)]


def test_a_single_null_survives_csv(spark):
    for kind in ("rate double", "name string"):
        frame = spark.createDataFrame([(None,)], kind)
        path = run_folder(spark, "test_null")
        write_csv(frame, path)
        assert [tuple(r) for r in scan_csv(spark, path, frame.schema).collect()] == [(None,)]


def _checkpoints(spark):
    base = run_folder(spark, "test").removeprefix("file:").rsplit("/", 3)[0]
    return {os.path.join(d, name) for d, names, _ in os.walk(base) for name in names if name.startswith("rdd-")}


def test_an_empty_table_still_has_its_columns_profiled(spark):
    rows = column_profile("t", spark.createDataFrame([], "a string, b string")).collect()
    assert sorted((r.column_name, r.rows, r.nulls, r.distinct_values, r.max_length) for r in rows) == [
        ("a", 0, 0, 0, None), ("b", 0, 0, 0, None),
    ]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, i) for i in range(1001, 1100)] + [(5000, 5000), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(301)} | {i: 1000 for i in range(1000, 1100)}


def test_erasure_writes_new_tables_and_leaves_the_old_ones(spark, small_dir, tmp_path):
    old, new = str(tmp_path / "old"), str(tmp_path / "new")
    tables = (history.CHANGES, history.CUSTOMER_RECORDS, history.CUSTOMER_ORDERS)
    for table in tables:
        spark.read.parquet(f"{small_dir}/{table}.parquet").write.parquet(f"{old}/{table}")
    report = {r.dataset: r for r in history.erase_customers(spark, old, new).collect()}
    erased = {r[0] for r in erased_customers(spark.read.parquet(f"{old}/{history.CHANGES}")).collect()}
    assert erased and set(report) == set(tables)
    for table in tables:
        before, after = (spark.read.parquet(f"{root}/{table}") for root in (old, new))
        assert before.count() == report[table].rows_before and after.count() == report[table].rows_after
        assert after.schema == before.schema
        left = after.where(after.customer_id.isin(*erased))
        assert left.where("operation != 'delete'").isEmpty() if table == history.CHANGES else left.isEmpty()
