"""Entry points for reports that count each order and each claim once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import reports, returns
from basketry.plans.common import load_model, sql_money_sum, with_feeds


def spend_rank_by_country_order_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Customers ranked by order-grain lifetime spend within each country."""
    model = load_model(spark, folder)
    return reports.rank_spend(reports.lifetime_spend_by_profile(model.net_orders, model.customer_set))


SPEND_RANK_BY_COUNTRY_ORDER_GRAIN_SQL = with_feeds(
    f"""
, spend AS (SELECT customer_id, country, {sql_money_sum('net_amount')} AS lifetime_spend
            FROM order_facts GROUP BY ALL)
SELECT customer_id, country, lifetime_spend,
       CAST(rank() OVER (PARTITION BY country ORDER BY lifetime_spend DESC NULLS LAST) AS INTEGER) AS rank
FROM spend
"""
)


def rolling_order_count_order_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Per order, the customer's distinct orders in the eight dates ending on its day."""
    return reports.rolling_order_count(load_model(spark, folder).cleaned_orders)


ROLLING_ORDER_COUNT_ORDER_GRAIN_SQL = with_feeds(
    """
, o AS (SELECT DISTINCT order_id, customer_id, order_date FROM cleaned_orders)
SELECT a.order_id, a.customer_id, a.order_date,
       (SELECT count(DISTINCT b.order_id) FROM o b
        WHERE b.customer_id = a.customer_id
          AND ((a.order_date IS NULL AND b.order_date IS NULL)
               OR (b.order_date BETWEEN a.order_date - 7 AND a.order_date))) AS rolling_7day_orders
FROM o a
"""
)


def monthly_category_share_order_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly category share with each order's amount split over its items by value."""
    model = load_model(spark, folder)
    return reports.monthly_category_share_allocated(model.order_facts, model.matched_items)


MONTHLY_CATEGORY_SHARE_ORDER_GRAIN_SQL = with_feeds(
    """
, w AS (SELECT order_id, category, quantity * unit_price AS weight FROM matched_items
        WHERE quantity * unit_price > 0),
  ow AS (SELECT order_id, sum(weight) AS order_weight FROM w GROUP BY order_id),
  alloc AS (
    SELECT f.order_year, f.order_month, w.category, f.net_amount * w.weight / ow.order_weight AS allocation
    FROM order_facts f JOIN w ON f.order_id = w.order_id JOIN ow ON f.order_id = ow.order_id
    UNION ALL
    SELECT f.order_year, f.order_month, NULL, f.net_amount FROM order_facts f
    WHERE f.order_id NOT IN (SELECT order_id FROM ow)),
  by_category AS (SELECT order_year, order_month, category, sum(allocation) AS category_revenue
                  FROM alloc GROUP BY ALL),
  totals AS (SELECT order_year, order_month, sum(net_amount) AS monthly_total FROM order_facts GROUP BY ALL)
SELECT c.order_year, c.order_month, c.category, c.category_revenue, t.monthly_total,
       CASE WHEN t.monthly_total <> 0 THEN 100 * c.category_revenue / t.monthly_total END AS revenue_share_pct
FROM by_category c JOIN totals t
  ON c.order_year IS NOT DISTINCT FROM t.order_year AND c.order_month IS NOT DISTINCT FROM t.order_month
"""
)


def return_rate_overall_order_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Share of distinct cleaned orders with at least one claim."""
    model = load_model(spark, folder)
    return returns.return_rate_overall_orders(model.order_set, model.cleaned_returns)


RETURN_RATE_OVERALL_ORDER_GRAIN_SQL = with_feeds(
    """
SELECT count(*) AS orders, count(r.order_id) AS returned_orders,
       CASE WHEN count(*) > 0 THEN count(r.order_id) / count(*) END AS return_rate
FROM order_keys k LEFT JOIN returned_keys r ON k.order_id = r.order_id
"""
)


def return_rate_by_customer_order_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer, the share of its distinct orders with a claim."""
    model = load_model(spark, folder)
    return returns.return_rate_by_customer_orders(model.order_set, model.cleaned_returns)


RETURN_RATE_BY_CUSTOMER_ORDER_GRAIN_SQL = with_feeds(
    """
SELECT o.customer_id, count(*) AS orders, count(r.order_id) AS returned_orders,
       count(r.order_id) / count(*) AS return_rate
FROM (SELECT DISTINCT customer_id, order_id FROM cleaned_orders) o
LEFT JOIN returned_keys r ON o.order_id = r.order_id
GROUP BY o.customer_id
"""
)


def top_refunds_order_grain(spark: SparkSession, folder: str) -> DataFrame:
    """The ten customers with the largest refund totals, each claim counted once."""
    model = load_model(spark, folder)
    return returns.top_refunds(returns.refund_totals_orders(model.order_set, model.return_set))


TOP_REFUNDS_ORDER_GRAIN_SQL = with_feeds(
    f"""
SELECT o.customer_id, {sql_money_sum('r.refund_amount')} AS total_refund
FROM (SELECT DISTINCT customer_id, order_id FROM cleaned_orders) o
LEFT JOIN (SELECT DISTINCT * FROM cleaned_returns) r ON o.order_id = r.order_id
GROUP BY o.customer_id ORDER BY total_refund DESC NULLS LAST, o.customer_id LIMIT 10
"""
)


def return_rate_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Per item category, the share of orders containing it that have a claim."""
    model = load_model(spark, folder)
    return returns.return_rate_by_category(model.orders_with_items, model.cleaned_returns)


RETURN_RATE_BY_CATEGORY_SQL = with_feeds(
    """
SELECT u.category, count(*) AS orders, count(r.order_id) AS returned_orders,
       count(r.order_id) / count(*) AS return_rate
FROM (SELECT DISTINCT order_id, category FROM orders_with_items) u
LEFT JOIN returned_keys r ON u.order_id = r.order_id
GROUP BY u.category
"""
)


def return_rate_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer tier, the share of distinct orders with a claim."""
    model = load_model(spark, folder)
    return returns.return_rate_by_tier(model.order_facts, model.cleaned_returns)


RETURN_RATE_BY_TIER_SQL = with_feeds(
    """
SELECT u.customer_tier, count(*) AS orders, count(r.order_id) AS returned_orders,
       count(r.order_id) / count(*) AS return_rate
FROM (SELECT DISTINCT order_id, customer_tier FROM order_facts) u
LEFT JOIN returned_keys r ON u.order_id = r.order_id
GROUP BY u.customer_tier
"""
)
