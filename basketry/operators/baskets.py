"""Basket analysis over order lines: product pairs, category sets, top products,
order reconciliation and return lags."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions import money_parts, money_total, normalised
from basketry.operators.ranking import top_k_within


def line_value() -> F.Column:
    return F.col("quantity") * F.col("unit_price")


def co_purchase_pairs(items: DataFrame, min_orders: int = 25) -> DataFrame:
    """Unordered product pairs bought together in at least ``min_orders`` orders.

    A pair can only reach the threshold when both products do, so baskets are
    first cut to products in at least ``min_orders`` orders (an exact prune).
    The self-join on order_id is planned by adaptive execution, which splits
    an order with unusually many lines over several tasks.
    """
    baskets = items.where(F.col("product_id").isNotNull() & F.col("order_id").isNotNull()).select(
        "order_id", "product_id"
    ).distinct()
    frequent = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders")).where(
        F.col("_orders") >= min_orders
    )
    kept = baskets.join(frequent.select("product_id"), "product_id", "left_semi")
    left = kept.select("order_id", F.col("product_id").alias("product_a"))
    right = kept.select("order_id", F.col("product_id").alias("product_b"))
    pairs = left.join(right, "order_id").where(F.col("product_a") < F.col("product_b"))
    return (
        pairs.groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders"))
        .where(F.col("orders") >= min_orders)
    )


def category_baskets(items: DataFrame) -> DataFrame:
    """Per order: the set of normalised categories of its lines, NULL left out; empty sets dropped."""
    labelled = items.where(F.col("order_id").isNotNull() & F.col("category").isNotNull())
    # Labels are normalised where the lines are; a join with the distinct spellings would shuffle every line for it.
    return (
        labelled.select("order_id", normalised("category").alias("category_norm"))
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_set("category_norm")).alias("items"))
    )


def frequent_category_sets(items: DataFrame, min_support: float = 0.02) -> DataFrame:
    """Category sets contained in at least ``min_support`` of the order baskets.

    Mined with Spark's parallel FP-growth, which partitions conditional
    baskets by item instead of enumerating subsets per basket.
    """
    baskets = category_baskets(items).select("items")
    baskets_total = baskets.count()
    if baskets_total == 0:
        return baskets.select(
            F.col("items").alias("categories"), F.lit(0).cast("long").alias("orders"), F.lit(0.0).alias("support")
        ).limit(0)
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(baskets)
    return model.freqItemsets.select(
        F.array_sort("items").alias("categories"),
        F.col("freq").cast("long").alias("orders"),
        (F.col("freq") / F.lit(float(baskets_total))).alias("support"),
    )


def top_products_by_category(items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest line revenue per normalised category.

    Lines are summed per raw category spelling and product first, so only
    those sums, not the lines, have their labels normalised.
    """
    priced = items.where(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull())
    by_spelling = priced.groupBy("category", "product_id").agg(money_parts(line_value()).alias("_value"))
    revenue = (
        by_spelling.withColumn("category_norm", normalised("category"))
        .groupBy("category_norm", "product_id")
        .agg(money_total("_value").alias("revenue"))
    )
    top = top_k_within(
        revenue, ["category_norm"], [F.col("revenue").desc_nulls_last(), F.col("product_id").asc_nulls_last()], k
    )
    return top.select("category_norm", "product_id", "revenue", F.col("position").cast("int"))


def order_reconciliation(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Billed total beside the value of the order's lines, per distinct (order_id, total)."""
    priced = F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()
    lines = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(priced).alias("priced_lines"),
        F.sum(F.when(priced, line_value())).alias("line_total"),
    )
    totals = orders.select("order_id", "total_amount").distinct()
    return totals.join(lines, "order_id").select(
        "order_id",
        "total_amount",
        "lines",
        "priced_lines",
        "line_total",
        (F.col("total_amount") - F.col("line_total")).alias("difference"),
    )


def return_lag_by_reason(returns: DataFrame, orders: DataFrame) -> DataFrame:
    """Per normalised reason: claims, mean days from order to claim, claims dated before their order.

    ``returns`` holds distinct claim rows.  Each claim is paired with every
    distinct (order_id, order_date) of its order; claims without an order
    are left out.
    """
    claim_cols = ["return_id", "order_id", "return_date", "reason", "refund_amount"]
    order_days = orders.select("order_id", "order_date").distinct()
    pairs = returns.select(*claim_cols).join(order_days, "order_id").withColumn(
        "_lag", F.datediff("return_date", "order_date")
    )
    per_claim = pairs.groupBy(*claim_cols).agg(
        F.sum("_lag").alias("_lag_sum"),
        F.count("_lag").alias("_lag_n"),
        F.max(F.col("_lag") < 0).alias("_early"),
    )
    return (
        per_claim.withColumn("reason_norm", normalised("reason"))
        .groupBy("reason_norm")
        .agg(
            F.count(F.lit(1)).alias("claims"),
            F.try_divide(F.sum("_lag_sum").cast("double"), F.sum("_lag_n").cast("double")).alias("avg_lag_days"),
            F.count_if(F.coalesce(F.col("_early"), F.lit(False))).alias("early_claims"),
        )
    )
