"""Reports of the hand-worked shop at line grain and at order grain."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketry.operators import facts as fact_ops
from tests.golden import golden_model


@pytest.fixture(scope="module")
def model(spark):
    return golden_model(spark)


def _ids(df, col):
    return sorted(r[0] for r in df.select(col).collect())


def test_rejects_and_orphans(model):
    assert _ids(model.rejected_orders, "order_id") == ["o5", "o6"]
    assert _ids(model.rejected_items, "item_id") == ["i7"]
    assert _ids(model.rejected_returns, "return_id") == ["r3"]
    assert _ids(model.orphan_items, "item_id") == ["i6", "i9"]
    assert _ids(model.orphan_returns, "return_id") == ["r4"]


def test_typed_amounts_merge_before_dates(model):
    o1 = model.cleaned_orders.where("order_id = 'o1'").collect()
    assert len(o1) == 1 and o1[0].total_amount == 100.0 and o1[0].order_date == dt.date(2024, 1, 1)
    o3 = model.cleaned_orders.where("order_id = 'o3'").first()
    assert o3.order_date == dt.date(2024, 1, 15)
    o4 = model.cleaned_orders.where("order_id = 'o4'").first()
    assert o4.order_date == dt.date(2024, 2, 3) and o4.is_negative_amount


def test_fact_rows_and_totals(model):
    lines = model.enriched_lines
    assert lines.count() == 7
    assert lines.where("order_id = 'o8'").count() == 0
    assert lines.agg(F.sum("net_amount")).first()[0] == pytest.approx(680)
    assert model.order_facts.count() == 7
    assert model.order_facts.agg(F.sum("net_amount")).first()[0] == pytest.approx(630)
    # every cleaned order keeps at least one row when items are optional
    all_orders = model.enriched_all_orders
    assert all_orders.select("order_id").distinct().count() == 7


def _ranks(df):
    return {(r.customer_id, r.country): (round(r.lifetime_spend, 6), r.rank) for r in df.collect()}


def _shares(df):
    return {(r.order_year, r.order_month, r.category): r for r in df.collect()}


def test_refund_anomalies(model):
    rows = fact_ops.refund_anomalies(model.return_set, model.order_facts).collect()
    assert [(r.return_id, r.refund_amount, r.net_amount) for r in rows] == [("r1", 95.0, pytest.approx(90.0))]
