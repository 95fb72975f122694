"""Approximate, sampled and learned reports stay within their stated error bounds."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from basketry.operators import approx
from basketry.plans import analytics
from basketry.plans.common import load_model


@pytest.fixture(scope="module")
def mid_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_distinct_estimate_within_five_percent(spark, mid_dir):
    exact = {(r.order_year, r.order_month): r.customers for r in analytics.distinct_customers_by_month(spark, mid_dir).collect()}
    estimate = {
        (r.order_year, r.order_month): r.customers_estimate
        for r in analytics.approx_distinct_customers_by_month(spark, mid_dir).collect()
    }
    assert estimate.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(estimate[k] - n) <= 0.05 * n, k
        if n == 1:
            assert estimate[k] == 1


def test_quantiles_within_rank_error(spark, mid_dir):
    facts = load_model(spark, mid_dir).order_facts.where(F.col("net_amount").isNotNull() & ~F.isnan("net_amount"))
    values = {}
    for r in facts.select("country", "net_amount").collect():
        values.setdefault(r.country, []).append(r.net_amount)
    for r in analytics.approx_net_amount_quantiles(spark, mid_dir).collect():
        group = values[r.country]
        assert r.n == len(group)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in group
            at_most = sum(1 for x in group if x <= v)
            assert (q - 0.01) * r.n <= at_most <= (q + 0.01) * r.n + 1, (r.country, q)


def test_heavy_hitters(spark, mid_dir):
    items = load_model(spark, mid_dir).matched_items.where(F.col("product_id").isNotNull())
    counts = {r.product_id: r["count"] for r in items.groupBy("product_id").count().collect()}
    total = sum(counts.values())
    got = {r.product_id: r.lines_estimate for r in analytics.approx_top_products(spark, mid_dir).collect()}
    for p, c in counts.items():
        if c >= 0.01 * total:
            assert p in got
        if c < 0.005 * total:
            assert p not in got
    for p, est in got.items():
        assert abs(est - counts[p]) <= 0.001 * total
    assert max(counts, key=counts.get) in got


def test_heavy_hitters_among_very_many_products(spark):
    # Every second line has a product of its own; the others share ten products.
    product = F.when(F.col("id") % 2 == 0, F.col("id")).otherwise(-(F.col("id") % 20)).cast("string")
    items = spark.range(400_000).repartition(8).select(product.alias("product_id"))
    found = {r.product_id: r.lines_estimate for r in approx.heavy_hitters(items).collect()}
    assert set(found) == {str(-n) for n in range(1, 20, 2)}
    assert all(abs(n - 20_000) <= 400 for n in found.values())
    assert approx.heavy_hitters(items.where("false")).count() == 0


def test_stratified_sample_sizes_and_repeatability(spark, mid_dir):
    facts = load_model(spark, mid_dir).order_facts
    strata = {}
    for r in facts.select("country", "order_id").distinct().collect():
        strata.setdefault(r.country, set()).add(r.order_id)
    sample = analytics.stratified_order_sample(spark, mid_dir)
    rows = sample.collect()
    drawn = {}
    for r in rows:
        drawn.setdefault(r.country, set()).add(r.order_id)
    for country, orders in strata.items():
        n = len(orders)
        k = len(drawn.get(country, ()))
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1, country
    drawn_ids = {r.order_id for r in rows}
    all_rows = facts.where(F.col("order_id").isin(list(drawn_ids))).count() if drawn_ids else 0
    assert len(rows) == all_rows
    again = analytics.stratified_order_sample(spark, mid_dir).collect()
    assert sorted(map(repr, rows)) == sorted(map(repr, again))


def _auc(pairs):
    positives = [s for s, y in pairs if y]
    negatives = [s for s, y in pairs if not y]
    wins = 0.0
    for p in positives:
        for n in negatives:
            wins += 1.0 if p > n else 0.5 if p == n else 0.0
    return wins / (len(positives) * len(negatives))


def test_return_risk_auc(spark, mid_dir):
    model = load_model(spark, mid_dir)
    scores = analytics.return_risk_scores(spark, mid_dir)
    returned = {r.order_id for r in model.cleaned_returns.select("order_id").distinct().collect()}
    pairs = [(r.score, r.order_id in returned) for r in scores.collect()]
    ids = [r.order_id for r in scores.collect()]
    assert len(ids) == len(set(ids))
    assert all(0.0 <= s <= 1.0 for s, _ in pairs)
    assert _auc(pairs) >= 0.65


def test_segments_label_every_customer_once(spark, small_dir):
    segments = analytics.customer_segments(spark, small_dir)
    customers = load_model(spark, small_dir).order_facts.select("customer_id").distinct().count()
    assert segments.count() == customers == segments.select("customer_id").distinct().count()
    assert {r.segment_label for r in segments.collect()} <= {"low", "medium", "high", "top"}


def test_recommendations_are_unbought(spark, small_dir):
    model = load_model(spark, small_dir)
    recs = analytics.product_recommendations(spark, small_dir)
    bought = model.order_set.select("order_id", "customer_id").join(model.matched_items, "order_id").select(
        "customer_id", "product_id"
    )
    assert recs.join(bought, ["customer_id", "product_id"], "left_semi").count() == 0
    assert recs.groupBy("customer_id").count().agg(F.max("count")).first()[0] <= 10


def test_forecast_covers_the_following_months(spark, small_dir):
    rows = analytics.monthly_revenue_forecast(spark, small_dir).collect()
    assert [(r.order_year, r.order_month) for r in rows] == [(2025, m) for m in range(1, 7)]
    assert all(math.isfinite(r.forecast_net_revenue) for r in rows)
