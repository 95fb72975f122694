"""Reports on how the shop's records changed over time, and on what refunds claim.

Arrivals are order rows with the day they arrived, changes are customer
records with the day they changed, and claim lines name the order lines that
a refund covers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions import net_amount, normalised, parse_double, parse_whole
from basketry.operators import conform
from basketry.sources.feeds import ORDERS


def _number(c: Column | str) -> Column:
    """A double without NaN, which becomes NULL and so drops out of sums."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def _month(day: str) -> Column:
    return F.trunc(day, "month")


def dated_arrivals(arrivals: DataFrame) -> DataFrame:
    """Order arrivals, typed and with keys and a readable order date; repeats stay."""
    typed = conform.typed(arrivals, ORDERS, keep=("arrival_id", "arrived_on"))
    return conform.normalise_rows(typed, ORDERS).where(F.col("order_date").isNotNull())


def revenue_as_known(arrivals: DataFrame) -> DataFrame:
    """Orders and net revenue per order month, as known at the end of every month with arrivals.

    An order counts with the version that arrived last by then.  Orders are
    reduced to one version per month of arrival, and those to totals per
    period in which versions held; only these few totals are spread over the
    months, so the work does not grow with the length of the history.
    """
    version = F.struct(_month("order_date").alias("order_month"), _number(net_amount()).alias("net"))
    latest = (
        dated_arrivals(arrivals)
        .groupBy("order_id", _month("arrived_on").alias("since"))
        .agg(F.max_by(version, F.struct("arrived_on", "arrival_id")).alias("version"))
    )
    following = F.expr("lead(since) OVER (PARTITION BY order_id ORDER BY since)")
    periods = (
        latest.withColumn("until", following)
        .groupBy("version.order_month", "since", "until")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("version.net").alias("net_revenue"))
        .checkpoint()
    )
    held = F.filter("months", lambda m: (m >= F.col("since")) & (F.col("until").isNull() | (m < F.col("until"))))
    return (
        periods.withColumn("months", periods.agg(F.collect_set("since")).scalar())
        .select(F.explode(held).alias("as_of_month"), "order_month", "orders", "net_revenue")
        .groupBy("as_of_month", "order_month")
        .agg(F.sum("orders").alias("orders"), F.sum("net_revenue").alias("net_revenue"))
    )


def tier_history(changes: DataFrame) -> DataFrame:
    """Each customer's tier over time: customer_id, tier, first_day and last_day (NULL while it holds).

    The last change of a day decides.  A deleted customer has no tier from
    that day on, until a later change brings one back.
    """
    tier = F.when(F.col("operation") != "delete", F.col("customer_tier"))
    return (
        changes.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", F.col("changed_on").alias("first_day"))
        .agg(F.max_by(F.struct(tier.alias("tier")), "change_id").alias("state"))
        .withColumn("next_day", F.expr("lead(first_day) OVER (PARTITION BY customer_id ORDER BY first_day)"))
        .select("customer_id", normalised("state.tier").alias("tier"), "first_day", F.date_sub("next_day", 1).alias("last_day"))
    )


def revenue_by_tier_at_purchase(net_orders: DataFrame, history: DataFrame) -> DataFrame:
    """Orders and net revenue per order month and the tier held on the day of the order."""
    orders = net_orders.where(F.col("order_date").isNotNull()).alias("o")
    on_the_day = (
        (F.col("o.customer_id") == F.col("h.customer_id"))
        & (F.col("o.order_date") >= F.col("h.first_day"))
        & (F.col("h.last_day").isNull() | (F.col("o.order_date") <= F.col("h.last_day")))
    )
    return (
        orders.join(history.alias("h"), on_the_day, "left")
        .groupBy(_month("order_date").alias("order_month"), "tier")
        .agg(F.countDistinct("order_id").alias("orders"), F.sum(_number("net_amount")).alias("net_revenue"))
    )


def typed_claim_lines(claim_lines: DataFrame) -> DataFrame:
    """Claim lines with their quantity and refund as numbers."""
    return claim_lines.withColumns({"quantity": parse_whole("quantity"), "refund_amount": parse_double("refund_amount")})


def refund_line_audit(claim_lines: DataFrame, typed_items: DataFrame) -> DataFrame:
    """What was claimed for each order line over all its claims, against what was bought.

    Lines are matched before they are grouped, so only claimed ones are.
    Where an order line was delivered in several versions, the customer gets
    the benefit: its largest quantity and value count.
    """
    claimed = claim_lines.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum("quantity").alias("claimed_quantity"),
        F.sum(_number("refund_amount")).alias("refunded"),
    )
    audited = (
        typed_items.select("item_id", "quantity", "unit_price", "category")
        .join(claimed, "item_id")
        .withColumn("category", normalised("category"))
        .groupBy("item_id", "claims", "claimed_quantity", "refunded")
        .agg(
            F.min("category").alias("category"),
            F.max("quantity").alias("bought_quantity"),
            F.max(F.col("quantity") * _number("unit_price")).alias("line_value"),
        )
    )
    too_many = F.coalesce(F.col("claimed_quantity") > F.col("bought_quantity"), F.lit(False))
    too_much = F.coalesce(F.col("refunded") > F.col("line_value") + 0.005, F.lit(False))
    return audited.select(
        "item_id", "category", "claims", "claimed_quantity", "refunded", "bought_quantity", "line_value",
        (too_many | too_much).alias("over_claimed"),
    )


def erased_customers(changes: DataFrame) -> DataFrame:
    """Ids of the customers whose last change is a deletion."""
    last = F.max_by("operation", F.struct("changed_on", "change_id"))
    return (
        changes.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(last.alias("operation"))
        .where(F.col("operation") == "delete")
        .select("customer_id")
    )
