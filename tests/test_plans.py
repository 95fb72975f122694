"""Physical plans have the shape the design relies on at scale."""

import contextlib
import io
import re

import pytest

from basketry.operators import baskets
from basketry.operators.facts import cached_model
from basketry.plans import analytics, conformed, facts, line_grain, order_grain
from basketry.plans.common import load_model


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


CORE = [
    (facts, "enriched_lines"),
    (facts, "order_facts"),
    (facts, "orphan_items"),
    (line_grain, "spend_rank_by_country"),
    (line_grain, "rolling_order_count"),
    (line_grain, "monthly_category_share"),
    (order_grain, "rolling_order_count_order_grain"),
    (order_grain, "monthly_category_share_order_grain"),
    (order_grain, "return_rate_by_tier"),
    (analytics, "rfm_scores"),
    (analytics, "order_gap_days"),
]


@pytest.mark.parametrize("module,name", CORE, ids=[n for _, n in CORE])
def test_no_pairing_without_keys_and_no_python(spark, small_dir, module, name):
    text = plan_text(getattr(module, name)(spark, small_dir))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text
    assert "EvalPython" not in text


def test_key_filters_reach_the_scan(spark, small_dir):
    text = plan_text(conformed.cleaned_orders(spark, small_dir))
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(customer_id)]" in text


def test_only_needed_columns_are_read(spark, small_dir):
    text = plan_text(conformed.negative_amount_flag(spark, small_dir))
    assert "ReadSchema: struct<order_id:string,total_amount:string>" in text


def test_ranks_use_range_partitioning(spark, small_dir, monkeypatch):
    # The ranks' slices are stored before the ranks are derived, so they are in a plan of their own.
    stored, frame = [], type(spark.range(1))
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda self: stored.append(plan_text(self)) or checkpoint(self))
    order_grain.spend_rank_by_country_order_grain(spark, small_dir)
    assert any("rangepartitioning" in text for text in stored)


def test_scans_are_not_dealt_out_again(spark, small_dir):
    text = plan_text(conformed.typed_orders(spark, small_dir))
    assert "Exchange" not in text


def test_top_k_per_group_limits_before_the_shuffle(spark, small_dir):
    text = plan_text(analytics.top_products_by_category(spark, small_dir))
    assert "WindowGroupLimit" in text


@pytest.mark.parametrize(
    "module,name,scans",
    [
        (line_grain, "spend_rank_by_country", {"order_feed": 1, "customer_feed": 1, "order_item_feed": 1}),
        (order_grain, "spend_rank_by_country_order_grain", {"order_feed": 1, "customer_feed": 1}),
        (order_grain, "rolling_order_count_order_grain", {"order_feed": 1}),
        (analytics, "rfm_scores", {"order_feed": 1}),
    ],
)
def test_each_feed_is_read_once(spark, small_dir, monkeypatch, module, name, scans):
    # A query reads a feed in the plans that it stores on the way, or in its final plan.
    plans, frame = [], type(spark.range(1))
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda self: plans.append(plan_text(self)) or checkpoint(self))
    plans.append(plan_text(getattr(module, name)(spark, small_dir)))
    read = "\n".join(plans)
    found = {feed: len(re.findall(rf"Location: .*/{feed}\.parquet", read)) for feed in ("order_feed", "customer_feed", "order_item_feed")}
    assert {feed: n for feed, n in found.items() if n} == scans


def test_repeated_items_are_removed_where_their_orders_meet(spark, small_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        texts = [plan_text(getattr(facts, name)(spark, small_dir)) for name in ("matched_items", "enriched_lines")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    for text in texts:
        assert "hashpartitioning(item_id" not in text


def test_labels_are_normalised_without_a_join(spark):
    items = spark.createDataFrame([("o1", " Toys"), ("o1", "toys"), ("o2", None)], "order_id string, category string")
    found = baskets.category_baskets(items)
    assert "Join" not in plan_text(found)
    assert [tuple(r) for r in found.collect()] == [("o1", ["toys"])]


def test_cached_rows_meet_by_order_without_another_shuffle(spark, small_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with cached_model(load_model(spark, small_dir)) as model:
            assert all(rows.count() for rows in model.distinct_rows)
            texts = [plan_text(frame) for frame in (model.orders_with_items, model.matched_items, model.orphan_returns)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert all("SortMergeJoin" in text and "ENSURE_REQUIREMENTS" not in text for text in texts)
    assert not any(rows.storageLevel.useMemory for rows in model.distinct_rows)
