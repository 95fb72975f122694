"""Streams that report what did not happen: claims without an order, orders without a claim, customers who stay away.

Both jobs keep their progress and state in a checkpoint under their work
folder.  Event time decides when to stop waiting, so results do not depend on
how the streams are cut into micro-batches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from basketry.functions import parse_day
from basketry.plans.common import load_model, read_stored, with_feeds
from basketry.plans.history import DATED_ARRIVALS_SQL
from basketry.sources.storage import run_folder
from basketry.streaming.io import append_files, read_output, stream_files
from basketry.streaming.replay import OUT_OF_ORDER_DAYS, store_in_order

CLAIM_DAYS = 60
LAPSE_DAYS = 90
# Groups in which customers are followed, each with one state.
CUSTOMER_GROUPS = 2048
# Files that one micro-batch reads of each stream.
FILES_A_BATCH = 16
_DAY, _DAY_MS = dt.timedelta(days=1), 86_400_000


# ---------------------------------------------------------------- claim matching


def match_claims(
    orders: DataFrame, claims: DataFrame, root: str, days: int = CLAIM_DAYS, out_of_order_days: int = OUT_OF_ORDER_DAYS
) -> DataFrame:
    """Match a stream of orders (order_id, arrived_on) with one of claims (return_id, order_id, return_date).

    They match if their days are at most ``days`` apart, whichever comes
    first; each order and each claim comes once.  When both streams have
    passed that time, an order or claim is forgotten, and reported if it
    found no partner.
    """
    order_rows = orders.withColumn("ordered_at", F.col("arrived_on").cast("timestamp"))
    claim_rows = claims.withColumn("claimed_at", F.col("return_date").cast("timestamp"))
    o = order_rows.withWatermark("ordered_at", f"{out_of_order_days} days").alias("o")
    c = claim_rows.withWatermark("claimed_at", f"{out_of_order_days} days").alias("c")
    wait = F.expr(f"INTERVAL {days} DAYS")
    near = (F.col("claimed_at") >= F.col("ordered_at") - wait) & (F.col("claimed_at") <= F.col("ordered_at") + wait)
    outcome = F.when(F.col("claimed_at").isNull(), "no_claim").when(F.col("ordered_at").isNull(), "no_order").otherwise("matched")
    reported = o.join(c, (F.col("o.order_id") == F.col("c.order_id")) & near, "full_outer").select(
        F.coalesce("o.order_id", "c.order_id").alias("order_id"), "arrived_on", "return_id", "return_date", outcome.alias("outcome")
    )
    append_files(reported, f"{root}/outcomes", f"{root}/_checkpoints/outcomes")
    # Only the marker rows that end a replayed stream have no order id.
    return read_output(orders.sparkSession, f"{root}/outcomes", reported.schema).where(F.col("order_id").isNotNull())


def streaming_claim_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and refund claims matched as both stream in; those without a partner reported after 60 days.

    Claims have no day of arrival, so each arrives on its return date.
    """
    root = run_folder(spark, "streaming_claim_matching")
    arrivals = read_stored(spark, folder, "order_arrival_feed").where(F.col("order_id").isNotNull())
    first_arrivals = arrivals.groupBy("order_id").agg(F.min("arrived_on").alias("arrived_on"))
    claims = (
        load_model(spark, folder)
        .cleaned_returns.where(F.col("order_id").isNotNull() & F.col("return_date").isNotNull())
        .select("return_id", "order_id", "return_date")
        .distinct()
    )
    days = first_arrivals.select("arrived_on").unionAll(claims.select("return_date")).agg(F.max("arrived_on")).first()[0]
    marker = (days or dt.date(1970, 1, 1)) + (CLAIM_DAYS + OUT_OF_ORDER_DAYS + 2) * _DAY
    streams = []
    for name, rows, day in (("orders", first_arrivals, "arrived_on"), ("claims", claims, "return_date")):
        store_in_order(rows, day, f"{root}/{name}", marker)
        streams.append(stream_files(spark, f"{root}/{name}", rows.schema, FILES_A_BATCH))
    return match_claims(*streams, root)


STREAMING_CLAIM_MATCHING_SQL = with_feeds(
    """
, o AS (SELECT order_id, min(arrived_on) AS arrived_on FROM order_arrival_feed WHERE order_id IS NOT NULL GROUP BY order_id),
  c AS (SELECT DISTINCT return_id, order_id, return_date FROM cleaned_returns
        WHERE order_id IS NOT NULL AND return_date IS NOT NULL)
SELECT coalesce(o.order_id, c.order_id) AS order_id, o.arrived_on, c.return_id, c.return_date,
       CASE WHEN c.order_id IS NULL THEN 'no_claim' WHEN o.order_id IS NULL THEN 'no_order' ELSE 'matched' END AS outcome
FROM o FULL JOIN c ON o.order_id = c.order_id AND abs(o.arrived_on - c.return_date) <= 60
"""
)


# ---------------------------------------------------------------- lapsed customers


def _advance(customer: list, today: int, lapse_days: int) -> list[tuple[int, int]]:
    """Bring one customer up to ``today``; returns the lapses found, each with the last order day before it.

    A customer is the latest order day, whether they are lapsed, and the
    latest order day of every arrival day that may still get more rows.
    """
    last, lapsed, waiting = customer
    found = []
    for day in sorted(d for d in waiting if d < today):
        if last is not None and not lapsed and last + lapse_days < day:
            found.append((last + lapse_days, last))
            lapsed = True
        order_day = waiting.pop(day)
        last = order_day if last is None else max(last, order_day)
        if day < last + lapse_days:
            lapsed = False
        elif not lapsed:
            found.append((day, last))
            lapsed = True
    if last is not None and not lapsed and last + lapse_days < today:
        found.append((last + lapse_days, last))
        lapsed = True
    customer[:2] = last, lapsed
    return found


def _follow_customers(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState, lapse_days: int = LAPSE_DAYS
) -> Iterator[pd.DataFrame]:
    """Advance a group of customers to the watermark's day; all days are counted from 1970."""
    customers = {}
    if state.exists:
        for name, last, lapsed, days, orders in zip(*state.get, strict=True):
            customers[name] = [last, lapsed, dict(zip(days, orders, strict=True))]
    for batch in batches:
        known = batch[batch["customer_id"].notna() & batch["order_day"].notna()]
        rows = zip(known["customer_id"], known["arrival_day"].astype(int), known["order_day"].astype(int), strict=True)
        for name, day, order_day in rows:
            waiting = customers.setdefault(name, [None, False, {}])[2]
            waiting[day] = max(order_day, waiting.get(day, order_day))
    if not customers:
        return

    now_ms = max(state.getCurrentWatermarkMs(), 0)
    found = [
        (name, *days) for name, customer in customers.items() for days in _advance(customer, now_ms // _DAY_MS, lapse_days)
    ]
    last, lapsed, waiting = zip(*customers.values(), strict=True)
    state.update((list(customers), list(last), list(lapsed), [list(w) for w in waiting], [list(w.values()) for w in waiting]))
    next_days = [day for w in waiting for day in w]
    next_days += [day + lapse_days for day, away in zip(last, lapsed, strict=True) if day is not None and not away]
    if next_days:
        state.setTimeoutTimestamp(max(min(next_days) * _DAY_MS, now_ms + 1))
    if found:
        yield pd.DataFrame(found, columns=["customer_id", "lapsed_day", "last_order_day"])


def report_lapsed(arrivals: DataFrame, root: str, out_of_order_days: int = OUT_OF_ORDER_DAYS) -> DataFrame:
    """Customers as they lapse: ``LAPSE_DAYS`` after their latest order, on the clock of a stream of order arrivals.

    A customer who orders again can lapse again.  Late rows with old orders
    can start a lapse but not end one.  Customers are followed in groups, as
    a call of Python for every single one would take most of the time.
    """
    rows = arrivals.select(
        F.pmod(F.xxhash64("customer_id"), F.lit(CUSTOMER_GROUPS)).alias("customers"),
        "customer_id",
        F.unix_date("arrived_on").alias("arrival_day"),
        F.when(F.col("order_id").isNotNull(), F.unix_date(parse_day("order_date"))).alias("order_day"),
        F.col("arrived_on").cast("timestamp").alias("arrived_at"),
    )
    lapses = (
        rows.withWatermark("arrived_at", f"{out_of_order_days} days")
        .groupBy("customers")
        .applyInPandasWithState(
            _follow_customers,
            "customer_id string, lapsed_day int, last_order_day int",
            "names array<string>, last array<int>, lapsed array<boolean>, days array<array<int>>, orders array<array<int>>",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        .select(
            "customer_id",
            F.date_from_unix_date("lapsed_day").alias("lapsed_on"),
            F.date_from_unix_date("last_order_day").alias("last_order_date"),
        )
    )
    append_files(lapses, f"{root}/lapses", f"{root}/_checkpoints/lapses")
    return read_output(arrivals.sparkSession, f"{root}/lapses", lapses.schema)


def streaming_lapsed_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers reported as lapsed when 90 days pass without an order, while orders stream in."""
    root = run_folder(spark, "streaming_lapsed_customers")
    arrivals = read_stored(spark, folder, "order_arrival_feed")
    last_day = arrivals.agg(F.max("arrived_on")).first()[0] or dt.date(1970, 1, 1)
    # The stream ends the day after the last arrival; lapses after that are not known yet.
    store_in_order(arrivals, "arrived_on", f"{root}/arrivals", last_day + (OUT_OF_ORDER_DAYS + 1) * _DAY)
    return report_lapsed(stream_files(spark, f"{root}/arrivals", arrivals.schema, FILES_A_BATCH), root)


STREAMING_LAPSED_CUSTOMERS_SQL = f"""
WITH d AS (SELECT customer_id, arrived_on AS day, max(order_date) AS last FROM ({DATED_ARRIVALS_SQL.replace("arrival_id,", "customer_id,", 1)})
           GROUP BY ALL),
l AS (SELECT customer_id, day, max(last) OVER w AS last, lead(day) OVER w AS next
      FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY day)),
s AS (SELECT *, CASE WHEN greatest(day, last + 90) < coalesce(next, (SELECT max(arrived_on) + 1 FROM order_arrival_feed))
                     THEN greatest(day, last + 90) END AS lapsed_on FROM l),
p AS (SELECT *, lag(lapsed_on) OVER (PARTITION BY customer_id ORDER BY day) AS before FROM s)
SELECT customer_id, CAST(lapsed_on AS DATE) AS lapsed_on, last AS last_order_date
FROM p WHERE lapsed_on IS NOT NULL AND (before IS NULL OR lapsed_on > day)
"""
