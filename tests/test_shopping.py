"""Purchase patterns, the product network, shared customers and near-equal texts, on small rows made up for the tests."""

import datetime as dt
import os
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from basketry.operators import purchases
from basketry.plans import incremental, shopping
from basketry.plans.common import load_model
from basketry.sources.storage import run_folder
from basketry.streaming.io import settings


def _follows(history: list[set[str]], pattern: tuple[str, ...]) -> bool:
    days = iter(history)
    return all(any(product in day for day in days) for product in pattern)


def test_patterns_are_those_that_enough_customers_follow(spark):
    rng = random.Random(8)
    rows = [(c, dt.date(2024, 1, rng.randint(1, 6)), rng.choice("pqrs")) for c in range(40) for _ in range(rng.randint(1, 7))]
    rows += [(None, dt.date(2024, 1, 1), "p"), (3, dt.date(2024, 1, 2), None)]
    history = defaultdict(lambda: defaultdict(set))
    for customer, day, product in rows:
        if customer is not None and product is not None:
            history[customer][day].add(product)
    histories = [[days[d] for d in sorted(days)] for days in history.values()]

    frequent, longer = {}, [(p,) for p in "pqrs"]
    while longer:
        counts = {pattern: sum(_follows(h, pattern) for h in histories) for pattern in longer}
        kept = {pattern: n for pattern, n in counts.items() if 1000 * n >= 100 * len(histories)}
        frequent |= kept
        longer = [(*pattern, p) for pattern in kept for p in "pqrs"]
    expected = {(p, n, round(n / frequent[p[:-1]], 9)) for p, n in frequent.items() if len(p) > 1}

    table = spark.createDataFrame(rows, "customer_id int, bought_on date, product_id string")
    got = purchases.next_purchase_patterns(table, per_thousand=100).collect()
    assert {(tuple(r.products), r.customers, round(r.confidence, 9)) for r in got} == expected
    assert any(len(p) > 2 for p, _, _ in expected)
    assert purchases.next_purchase_patterns(table.where("false")).count() == 0


def test_network_rank_solves_its_equation(spark):
    rng = random.Random(9)
    rows = [(b, rng.choice("abcdefgh")) for b in range(60) for _ in range(rng.randint(1, 4))]
    rows += [(1, None), (900, "alone"), (901, "x"), (901, "y"), (901, "y")]
    baskets = defaultdict(set)
    for basket, product in rows:
        baskets[basket] |= {product} - {None}
    names = sorted({p for b in baskets.values() if len(b) > 1 for p in b})
    weight = np.zeros((len(names), len(names)))
    for basket in baskets.values():
        for p, q in combinations(sorted(basket), 2):
            weight[names.index(p), names.index(q)] += 1
            weight[names.index(q), names.index(p)] += 1
    solution = np.linalg.solve(np.eye(len(names)) - 0.85 * weight / weight.sum(axis=0), np.full(len(names), 0.15 / len(names)))
    table = spark.createDataFrame(rows, "basket_id int, product_id string")
    got = {r.product_id: r.score for r in purchases.network_rank(table).collect()}
    assert got.keys() == set(names)
    assert max(abs(got[p] - x) for p, x in zip(names, solution, strict=True)) < 1e-10
    assert purchases.network_rank(table.where("false")).count() == 0


def test_shared_customers_are_estimated_within_five_percent(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    buyers = defaultdict(set)
    for r in load_model(spark, folder).order_rows.where("order_date IS NOT NULL").collect():
        buyers[r.order_date.replace(day=1)].add(r.customer_id)
    got = {(r.month_a, r.month_b): r.shared_estimate for r in shopping.customers_shared_between_months(spark, folder).collect()}
    assert got.keys() == set(combinations(sorted(buyers), 2))
    for (a, b), estimate in got.items():
        assert abs(estimate - len(buyers[a] & buyers[b])) <= 0.05 * len(buyers[a] | buyers[b])


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_deliveries_applied_again_or_cut_otherwise_give_the_same_totals(spark):
    day = dt.date
    rows = [
        (1, day(2024, 1, 5), "a", "c", day(2024, 1, 4), 10.0, 0.0),
        (2, day(2024, 1, 6), "b", "c", day(2024, 1, 5), 20.0, 50.0),
        (3, day(2024, 2, 1), "a", "c", day(2024, 2, 1), 7.5, 0.0),  # moves order a to February
        (4, day(2024, 2, 1), "n", "c", day(2023, 12, 1), float("nan"), 0.0),
        (5, day(2024, 3, 1), "b", "c", day(2024, 2, 9), 4.0, 0.0),  # January has no order left
    ]
    columns = "arrival_id long, arrived_on date, order_id string, customer_id string, order_date date, total_amount double, discount_pct double"
    table = spark.createDataFrame(rows, columns)
    expected = {(day(2023, 12, 1), 1, None), (day(2024, 2, 1), 2, 11.5)}
    for cuts in ([(1, 2), (3, 4), (5, 5)], [(1, 2), (3, 4), (3, 4), (5, 5), (3, 4)], [(1, 1), (2, 5)]):
        store = run_folder(spark, "test_revenue")
        for first, last in cuts:
            incremental.apply_delivery(table.where(f"arrival_id BETWEEN {first} AND {last}"), f"part-{first}", store)
        assert {tuple(r) for r in incremental.monthly_revenue(spark, store).collect()} == expected


def test_stored_orders_that_a_delivery_does_not_name_are_not_shuffled(spark):
    row = (1, dt.date(2024, 1, 5), "a", "c", dt.date(2024, 1, 4), 10.0, 0.0)
    columns = "arrival_id long, arrived_on date, order_id string, customer_id string, order_date date, total_amount double, discount_pct double"
    store = run_folder(spark, "test_revenue")
    for delivery in ("first", "second"):
        incremental.apply_delivery(spark.createDataFrame([row], columns), delivery, store)
    with settings(spark, incremental.FILTER_ENTRIES | {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = incremental._changed(spark, store, "second")._jdf.queryExecution().executedPlan().toString()
    assert "might_contain" in plan
