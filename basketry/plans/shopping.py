"""Entry points for reports on substitutes, purchase sequences, waiting times and the co-purchase network."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import purchases, similarity
from basketry.plans.common import load_model, read_stored, sql_label, with_feeds
from basketry.sources.storage import run_folder


def substitute_products(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products of one category whose usual prices lie within two percent."""
    prices = similarity.usual_prices(load_model(spark, folder).cleaned_items)
    return similarity.substitutes(prices.checkpoint())  # both sides of the pairs read it


SUBSTITUTE_PRODUCTS_SQL = with_feeds(
    f"""
, p AS (SELECT product_id, median(unit_price) FILTER (WHERE unit_price > 0 AND NOT isnan(unit_price)) AS price,
               min({sql_label('category')}) AS category
        FROM cleaned_items WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, a.category, a.price AS price_a, b.price AS price_b
FROM p a JOIN p b ON a.category = b.category AND a.product_id < b.product_id
WHERE a.price > 0 AND b.price > 0 AND greatest(a.price, b.price) <= 1.02 * least(a.price, b.price) + 0.000001
"""
)


def customers_shared_between_months(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated customers that every two months share, from stored monthly summaries.

    A new month only adds its own summary: earlier orders are not read again.
    """
    sketches = purchases.monthly_customer_sketches(load_model(spark, folder).order_rows)
    path = run_folder(spark, "monthly_customer_sketches")
    sketches.write.parquet(path)
    return purchases.shared_customers(spark.read.schema(sketches.schema).parquet(path))


def next_purchase_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Products that at least 3 in 1000 customers buy one after another on different days."""
    return purchases.next_purchase_patterns(read_stored(spark, folder, "basket_feed"))


def product_network_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Products ranked by their weight in the co-purchase network."""
    return purchases.network_rank(read_stored(spark, folder, "basket_feed"))


def next_purchase_waiting_time(spark: SparkSession, folder: str, last_day: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """How long customers take to buy again, those not back by ``last_day`` included."""
    return purchases.waiting_times(load_model(spark, folder).order_rows, last_day)


NEXT_PURCHASE_WAITING_TIME_SQL = with_feeds(
    """
, d AS (SELECT DISTINCT customer_id, order_date FROM cleaned_orders WHERE order_date <= DATE '2024-12-31'),
  w AS (SELECT order_date, lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS next FROM d),
  l AS (SELECT CAST(coalesce(next, DATE '2024-12-31') - order_date AS INTEGER) AS days, next IS NOT NULL AS back FROM w),
  r AS (SELECT days, count(*) AS returned FROM l WHERE back GROUP BY days),
  t AS (SELECT days, (SELECT count(*) FROM l WHERE l.days >= r.days) AS at_risk, returned FROM r)
SELECT days, at_risk, returned, product(1 - returned / at_risk) OVER (ORDER BY days) AS still_waiting FROM t
"""
)
