"""Approximate and sampled reports that trade exactness for cheaper plans."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: the rank error is at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000
# Products that the frequent-items sketch tracks, times the share of lines that makes a product frequent.
TRACKED_PER_SHARE = 100


def approx_distinct_by_month(orders: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per order month."""
    return orders.groupBy(
        F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month")
    ).agg(F.approx_count_distinct("customer_id", rsd).alias("customers_estimate"))


def approx_quantiles(facts: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate p50, p90 and p99 of net_amount per country, NULL and NaN amounts left out."""
    amounts = facts.where(F.col("net_amount").isNotNull() & ~F.isnan("net_amount"))
    q = F.percentile_approx("net_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        amounts.groupBy("country")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("country", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def heavy_hitters(items: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of the lines with a product, with their estimated line counts.

    A frequent-items sketch of fixed size is filled in one pass and merged, so
    neither memory nor shuffle grows with the number of products.  It tracks
    enough products that a count is off by less than ``share`` / 10 of all
    lines.  The cut sits halfway between ``share`` and ``share / 2``, so no
    product above the one or below the other is misjudged.
    """
    least = 0.75 * share
    tracked = math.ceil(TRACKED_PER_SHARE / share)
    sketch = F.call_function("approx_top_k", "product_id", F.lit(math.ceil(1 / least)), F.lit(tracked))
    lines = items.where(F.col("product_id").isNotNull())
    return (
        lines.agg(F.count(F.lit(1)).alias("lines"), sketch.alias("top"))
        .select("lines", F.inline("top").alias("product_id", "lines_estimate"))
        .where(F.col("lines_estimate") >= F.lit(least) * F.col("lines"))
        .select("product_id", "lines_estimate")
    )


def bernoulli_orders(facts: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """All rows of orders drawn independently with probability ``fraction``.

    The draw hashes the order id with the seed, so it needs no shuffle, keeps
    every row of a drawn order, and gives the same sample for the same seed.
    """
    # The hash without its sign bit lies evenly below 2^63.
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("order_id")), 1)
    draw = place < F.lit(min(int(fraction * 2**63), 2**63 - 1))
    return facts.where(draw).select("order_id", "customer_id", "country", "order_date", "net_amount")
