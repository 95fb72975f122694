"""Customer timelines: summaries, first orders, gaps, cohorts, RFM scores and identities.

Per-customer orderings work on (customer, day) pairs rather than order rows:
a customer's distinct order days are bounded by the calendar span, so even
an account holding a large share of all orders sorts a small group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions import email_key, money_sum, net_amount
from basketry.operators.components import connected_components
from basketry.operators.joins import null_safe_join
from basketry.operators.ranking import value_ranks


def order_summary(orders: DataFrame) -> DataFrame:
    """Per customer: distinct orders, first and last order day and total net amount."""
    return orders.groupBy("customer_id").agg(
        F.countDistinct("order_id").alias("orders"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.sum(net_amount()).alias("total_net"),
    )


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Per order day: distinct orders, gross and net revenue; undated orders left out."""
    return (
        orders.where(F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(
            F.countDistinct("order_id").alias("orders"),
            F.sum("total_amount").alias("gross_revenue"),
            F.sum(net_amount()).alias("net_revenue"),
        )
    )


def revenue_rollup(facts: DataFrame) -> DataFrame:
    """Net revenue and distinct orders at (country, tier, year), (country, tier),
    (country) and overall, with ``level`` 0 to 3 telling the levels apart."""
    level = (F.grouping("country") + F.grouping("customer_tier") + F.grouping("order_year")).cast("int")
    return facts.rollup("country", "customer_tier", "order_year").agg(
        level.alias("level"),
        F.sum("net_amount").alias("net_revenue"),
        F.countDistinct("order_id").alias("orders"),
    ).select("country", "customer_tier", "order_year", "level", "net_revenue", "orders")


def distinct_by_month(orders: DataFrame) -> DataFrame:
    """Distinct customers and orders per order month; undated orders form one group."""
    return orders.groupBy(
        F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month")
    ).agg(F.countDistinct("customer_id").alias("customers"), F.countDistinct("order_id").alias("orders"))


def order_gaps(orders: DataFrame) -> DataFrame:
    """Per distinct dated order: the customer's previous order day and the days since."""
    dated = orders.where(F.col("order_date").isNotNull()).select("order_id", "customer_id", "order_date").distinct()
    days = dated.select("customer_id", "order_date").distinct()
    w = Window.partitionBy("customer_id").orderBy("order_date")
    previous = days.withColumn("previous_order_date", F.lag("order_date").over(w))
    return dated.join(previous, ["customer_id", "order_date"]).select(
        "order_id",
        "customer_id",
        "order_date",
        "previous_order_date",
        F.datediff("order_date", "previous_order_date").alias("days_since_previous"),
    )


def first_orders(orders: DataFrame) -> DataFrame:
    """Per customer: first order day, smallest order id that day and orders that day."""
    per_day = (
        orders.where(F.col("order_date").isNotNull())
        .groupBy("customer_id", "order_date")
        .agg(F.min("order_id").alias("first_order_id"), F.countDistinct("order_id").alias("orders_on_first_day"))
    )
    first = per_day.groupBy("customer_id").agg(
        F.min(F.struct("order_date", "first_order_id", "orders_on_first_day")).alias("_first")
    )
    return first.select(
        "customer_id",
        F.col("_first.order_date").alias("first_order_date"),
        F.col("_first.first_order_id").alias("first_order_id"),
        F.col("_first.orders_on_first_day").alias("orders_on_first_day"),
    )


def _month_index(day: str) -> F.Column:
    return F.year(day) * 12 + F.month(day)


def cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per signup month and month offset: active customers and cohort size."""
    cohorts = (
        customers.where(F.col("signup_date").isNotNull() & F.col("customer_id").isNotNull())
        .select("customer_id", F.trunc("signup_date", "month").alias("cohort_month"))
        .distinct()
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    order_months = (
        orders.where(F.col("order_date").isNotNull())
        .select("customer_id", F.trunc("order_date", "month").alias("order_month"))
        .distinct()
    )
    active = (
        cohorts.join(order_months, "customer_id")
        .select(
            "cohort_month",
            (_month_index("order_month") - _month_index("cohort_month")).cast("int").alias("months_since_signup"),
            "customer_id",
        )
        .groupBy("cohort_month", "months_since_signup")
        .agg(F.countDistinct("customer_id").alias("active_customers"))
    )
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_since_signup", "active_customers", "cohort_size"
    )


def rfm_scores(orders: DataFrame, reference_date: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Recency, frequency and monetary value per customer with a dated order, each scored 1 to 5.

    A score is 1 + floor(5 × w / n), w the customers with a strictly worse
    value and n all scored customers.  Ranks come from the distributed rank,
    so no step sorts all customers in one task.
    """
    per_customer = orders.groupBy("customer_id").agg(
        F.max("order_date").alias("_last"),
        F.countDistinct("order_id").alias("frequency"),
        money_sum(net_amount()).alias("monetary"),
    )
    scored = per_customer.where(F.col("_last").isNotNull()).select(
        "customer_id",
        F.datediff(F.lit(reference_date), F.col("_last")).alias("recency_days"),
        "frequency",
        "monetary",
    ).checkpoint()  # three ranks and their joins read it
    ranks = {
        "recency_days": value_ranks(scored, "recency_days", descending=True, name="_r", group_size="_n"),
        "frequency": value_ranks(scored, "frequency", descending=False, name="_f"),
        "monetary": value_ranks(scored, "monetary", descending=False, nulls_first=True, name="_m"),
    }
    for value, ranked in ranks.items():
        scored = null_safe_join(scored, ranked, [value])

    def score(rank: str) -> F.Column:
        return (F.floor(F.lit(5) * (F.col(rank) - 1) / F.col("_n")) + 1).cast("int")

    return scored.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        score("_r").alias("r_score"),
        score("_f").alias("f_score"),
        score("_m").alias("m_score"),
    )


def identity_groups(customers: DataFrame) -> DataFrame:
    """Customer ids linked transitively through shared normalised e-mail addresses.

    Each address links its customers to the smallest of them (a star, never
    all pairs); the connected groups take the smallest id as their label.
    """
    nodes = customers.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    links = (
        customers.where(F.col("customer_id").isNotNull())
        .select("customer_id", email_key("email").alias("_email"))
        .where(F.col("_email").isNotNull())
        .distinct()
    )
    hubs = links.groupBy("_email").agg(F.min("customer_id").alias("_hub"))
    groups = connected_components(links.join(hubs, "_email").select("customer_id", "_hub"))
    labels = nodes.join(groups.withColumnRenamed("node", "customer_id"), "customer_id", "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("identity_id")
    )
    sizes = labels.groupBy("identity_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "identity_id").select("customer_id", "identity_id", "group_size")
