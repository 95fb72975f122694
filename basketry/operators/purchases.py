"""What customers buy after what, how long they wait, whom months share, and which products hold the range together."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Binary logarithm of the entries that a month's customer sketch holds: estimates are off by about 1 part in 128.
SKETCH_SIZE = 14
# Chance of following a link instead of jumping to any product.
DAMPING = 0.85


def next_purchase_patterns(purchases: DataFrame, per_thousand: int = 3) -> DataFrame:
    """Products bought one after another on different days by at least ``per_thousand`` in 1000 customers.

    ``purchases`` has customer_id, bought_on and product_id.  Returns
    ``products`` (two or more, in order), ``customers`` who bought them in
    that order with anything between, and ``confidence``: their share among
    those who bought all but the last.
    """
    known = purchases.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
    days = known.groupBy("customer_id", "bought_on").agg(F.collect_set("product_id").alias("products"))
    # Days are bounded by the calendar, so a customer's history is small however much they buy.
    histories = (
        days.groupBy("customer_id")
        .agg(F.array_sort(F.collect_list(F.struct("bought_on", "products")))["products"].alias("sequence"))
        .select("sequence")
        .checkpoint()
    )
    customers = histories.count()
    if not customers:
        return histories.select(F.array(F.lit("")).alias("products"), F.lit(0).cast("long").alias("customers"), F.lit(0.0).alias("confidence")).limit(0)
    # The miner rounds its threshold; the exact one follows.
    span = PrefixSpan(minSupport=0.000999 * per_thousand, maxPatternLength=2**31 - 1)
    found = span.findFrequentSequentialPatterns(histories)
    one_a_day = found.where(F.forall("sequence", lambda day: F.size(day) == 1)).select(F.flatten("sequence").alias("products"), F.col("freq").alias("customers"))
    frequent = one_a_day.where(F.col("customers") * 1000 >= per_thousand * customers).checkpoint()
    before = frequent.select(F.col("products").alias("before"), F.col("customers").alias("followers"))
    return (
        frequent.where(F.size("products") > 1)
        .withColumn("before", F.slice("products", 1, F.size("products") - 1))
        .join(before, "before")
        .select("products", "customers", (F.col("customers") / F.col("followers")).alias("confidence"))
    )


def waiting_times(orders: DataFrame, last_day: dt.date) -> DataFrame:
    """How long customers take to buy again, counting those who have not returned by ``last_day`` (Kaplan-Meier).

    Per length in days after which somebody returned: ``at_risk`` (waits at
    least that long), ``returned`` after exactly that time, and
    ``still_waiting``, the estimated share of waits that last longer.
    """
    bought = orders.where(F.col("order_date") <= F.lit(last_day)).select("customer_id", "order_date").distinct()
    following = F.lead("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    by_length = (
        bought.withColumn("next", following)
        .groupBy(F.datediff(F.coalesce("next", F.lit(last_day)), "order_date").alias("days"))
        .agg(F.count(F.lit(1)).alias("waits"), F.count("next").alias("returned"))
    )
    # One row per length in days: the calendar bounds what these windows sort.
    longer = Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    shorter = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    return (
        by_length.withColumn("at_risk", F.sum("waits").over(longer))
        .where(F.col("returned") > 0)
        .withColumn("still_waiting", F.product(1 - F.col("returned") / F.col("at_risk")).over(shorter))
        .select("days", "at_risk", "returned", "still_waiting")
    )


def monthly_customer_sketches(orders: DataFrame) -> DataFrame:
    """Per order month a summary of its customers, of the same limited size however many they are."""
    return (
        orders.where(F.col("order_date").isNotNull())
        .groupBy(F.trunc("order_date", "month").alias("month"))
        .agg(F.theta_sketch_agg("customer_id", SKETCH_SIZE).alias("sketch"))
    )


def shared_customers(sketches: DataFrame) -> DataFrame:
    """Estimated number of customers that every two months share, from :func:`monthly_customer_sketches` alone."""
    months = sketches.agg(F.collect_set("month")).scalar()
    a = sketches.select(F.col("month").alias("month_a"), F.col("sketch").alias("sketch_a"), months.alias("months"))
    later = F.filter("months", lambda m: m > F.col("month_a"))
    pairs = a.select("month_a", "sketch_a", F.explode(later).alias("month_b"))
    b = sketches.select(F.col("month").alias("month_b"), F.col("sketch").alias("sketch_b"))
    both = F.theta_sketch_estimate(F.theta_intersection("sketch_a", "sketch_b"))
    return pairs.join(b, "month_b").select("month_a", "month_b", both.alias("shared_estimate"))


def network_rank(baskets: DataFrame, precision: float = 1e-12) -> DataFrame:
    """Products scored by their weight in the co-purchase network (PageRank): product_id and score, adding up to 1.

    ``baskets`` has basket_id and product_id.  Two products are linked as
    often as baskets hold both.  Because links run both ways, the scores are
    found by Chebyshev iteration: each step corrects the one before last,
    which needs about a quarter of the steps of plain iteration, and their
    number follows from ``precision`` alone.
    """
    lines = baskets.where(F.col("product_id").isNotNull()).select("basket_id", "product_id").distinct()
    pairs = lines.join(lines.withColumnRenamed("product_id", "other"), "basket_id").where(F.col("product_id") != F.col("other"))
    links = pairs.groupBy("product_id", "other").agg(F.count(F.lit(1)).alias("weight"))
    # The part of each product's own score that it passes on to another.
    totals = links.groupBy(F.col("product_id").alias("other")).agg(F.sum("weight").alias("total"))
    links = links.join(totals, "other").select("product_id", "other", (DAMPING * F.col("weight") / F.col("total")).alias("part")).checkpoint()

    products = links.select("product_id").distinct()
    start = 1 / max(products.count(), 1)
    scores = products.select("product_id", F.lit(start).alias("score"), F.lit(start).alias("before")).checkpoint()
    rate = DAMPING / (1 + math.sqrt(1 - DAMPING**2))
    step = 1.0
    for i in range(math.ceil(math.log(precision) / math.log(rate))):
        step = 1.0 if i == 0 else 1 / (1 - DAMPING**2 * (2.0 if i == 1 else step) / 4)
        passed = links.join(scores.select(F.col("product_id").alias("other"), "score"), "other")
        arrived = passed.groupBy("product_id").agg(F.sum(F.col("part") * F.col("score")).alias("arrived"))
        moved = step * (F.col("arrived") + (1 - DAMPING) * start - F.col("before")) + F.col("before")
        scores = scores.join(arrived, "product_id").select("product_id", moved.alias("score"), F.col("score").alias("before")).checkpoint()
    return scores.select("product_id", "score")
