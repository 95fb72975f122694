"""Entry points for the reports as the original job computes them, at line grain.

An order's whole net amount repeats on each of its lines, and each claim on
each line of its order, so sums count an order once per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import reports, returns
from basketry.operators.quality import quality_summary as summarise_quality
from basketry.plans.common import load_model, sql_money_sum, with_feeds
from basketry.sources.storage import stored


def lifetime_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Net amount per customer and country over enriched lines."""
    return reports.lifetime_spend(load_model(spark, folder).enriched_lines)


LIFETIME_SPEND_SQL = with_feeds(
    f"SELECT customer_id, country, {sql_money_sum('net_amount')} AS lifetime_spend FROM enriched_lines GROUP BY ALL"
)


def spend_rank_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Customers ranked by line-grain lifetime spend within each country."""
    return reports.spend_rank_by_country(load_model(spark, folder).enriched_lines)


SPEND_RANK_BY_COUNTRY_SQL = with_feeds(
    f"""
, spend AS (SELECT customer_id, country, {sql_money_sum('net_amount')} AS lifetime_spend
            FROM enriched_lines GROUP BY ALL)
SELECT customer_id, country, lifetime_spend,
       CAST(rank() OVER (PARTITION BY country ORDER BY lifetime_spend DESC NULLS LAST) AS INTEGER) AS rank
FROM spend
"""
)


def rolling_order_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per enriched line, the customer's lines in the eight dates ending on its day."""
    lines = load_model(spark, folder).enriched_lines.select("order_id", "item_id", "customer_id", "order_date")
    return reports.rolling_line_count(stored(lines, "lines"))


ROLLING_ORDER_COUNT_SQL = with_feeds(
    """
SELECT order_id, item_id, customer_id, order_date,
       CASE WHEN order_date IS NULL
            THEN count(*) OVER (PARTITION BY customer_id, order_date IS NULL)
            ELSE count(*) OVER (PARTITION BY customer_id ORDER BY order_date
                                RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND CURRENT ROW) END
         AS rolling_7day_orders
FROM enriched_lines
"""
)


def monthly_category_share(spark: SparkSession, folder: str) -> DataFrame:
    """Category revenue per month and its share of the month, at line grain."""
    return reports.monthly_category_share(load_model(spark, folder).enriched_lines)


MONTHLY_CATEGORY_SHARE_SQL = with_feeds(
    """
, by_category AS (
  SELECT order_year, order_month, category, sum(net_amount) AS category_revenue
  FROM enriched_lines GROUP BY ALL)
SELECT order_year, order_month, category, category_revenue, monthly_total,
       CASE WHEN monthly_total <> 0 THEN 100 * category_revenue / monthly_total END AS revenue_share_pct
FROM (SELECT *, sum(category_revenue) OVER (PARTITION BY order_year, order_month) AS monthly_total
      FROM by_category)
"""
)


def return_rate_overall(spark: SparkSession, folder: str) -> DataFrame:
    """Returned rows over all rows of lines joined to claims."""
    return returns.return_rate_overall(load_model(spark, folder).orders_with_returns)


RETURN_RATE_OVERALL_SQL = with_feeds(
    """
SELECT CASE WHEN count(order_id) > 0 THEN count(return_id) / count(order_id) END AS return_rate
FROM orders_with_returns
"""
)


def return_rate_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Returned rows over rows per customer, lines joined to claims."""
    return returns.return_rate_by_customer(load_model(spark, folder).orders_with_returns)


RETURN_RATE_BY_CUSTOMER_SQL = with_feeds(
    """
SELECT customer_id, CASE WHEN count(order_id) > 0 THEN count(return_id) / count(order_id) END AS return_rate
FROM orders_with_returns GROUP BY customer_id
"""
)


def refund_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Refunds summed per customer over lines joined to claims."""
    return returns.refund_totals(load_model(spark, folder).orders_with_returns)


REFUND_TOTALS_SQL = with_feeds(
    f"SELECT customer_id, {sql_money_sum('refund_amount')} AS total_refund FROM orders_with_returns GROUP BY customer_id"
)


def top_refunds(spark: SparkSession, folder: str) -> DataFrame:
    """The ten customers with the largest line-grain refund totals."""
    return returns.top_refunds(returns.refund_totals(load_model(spark, folder).orders_with_returns))


TOP_REFUNDS_SQL = with_feeds(
    f"""
SELECT customer_id, {sql_money_sum('refund_amount')} AS total_refund FROM orders_with_returns
GROUP BY customer_id ORDER BY total_refund DESC NULLS LAST, customer_id LIMIT 10
"""
)


def quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched lines counted with and without a negative order total."""
    return summarise_quality(load_model(spark, folder).enriched_lines)


QUALITY_SUMMARY_SQL = with_feeds(
    "SELECT negative_amount, count(*) AS count FROM enriched_lines GROUP BY negative_amount"
)
