"""Shared pieces of the query entry points.

Every entry point takes ``(spark, folder)``, where the folder holds the four
stored feeds, and returns a lazy DataFrame.  Beside each entry point sits an
independent SQL statement (DuckDB dialect, over views named after the feeds)
that states the same result; the tests run both and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators.facts import OrderModel
from basketry.sources.feeds import read_feeds


def load_model(spark: SparkSession, folder: str) -> OrderModel:
    """The order model over the feeds stored in ``folder``."""
    return OrderModel(read_feeds(spark, folder))


def read_stored(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A table stored as ``<folder>/<table>.parquet``, under its own schema."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def sql_decimal(c: str) -> str:
    """SQL for the lenient text-to-double rule."""
    return (
        f"CASE WHEN regexp_full_match({c}, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') "
        f"THEN try_cast(trim({c}) AS DOUBLE) "
        f"WHEN regexp_full_match({c}, '\\s*NaN\\s*') THEN CAST('NaN' AS DOUBLE) END"
    )


def sql_whole(c: str) -> str:
    """SQL for the lenient text-to-int rule (truncating plain decimals)."""
    return (
        f"CASE WHEN regexp_full_match({c}, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)\\s*') "
        f"THEN try_cast(regexp_extract({c}, '^\\s*([+-]?)', 1) || "
        f"coalesce(nullif(regexp_extract({c}, '^\\s*[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END"
    )


def sql_day(c: str) -> str:
    """SQL for the three-format day rule: MM/dd/yyyy, then yyyy-MM-dd, then dd/MM/yyyy."""
    slash = "'[0-9]{2}/[0-9]{2}/[0-9]{4}'"
    dash = "'[0-9]{4}-[0-9]{2}-[0-9]{2}'"
    return (
        "coalesce("
        f"CASE WHEN regexp_full_match({c}, {slash}) THEN "
        f"try_cast(substr({c}, 7, 4) || '-' || substr({c}, 1, 2) || '-' || substr({c}, 4, 2) AS DATE) END, "
        f"CASE WHEN regexp_full_match({c}, {dash}) THEN try_cast({c} AS DATE) END, "
        f"CASE WHEN regexp_full_match({c}, {slash}) THEN "
        f"try_cast(substr({c}, 7, 4) || '-' || substr({c}, 4, 2) || '-' || substr({c}, 1, 2) AS DATE) END)"
    )


def sql_money_sum(x: str) -> str:
    """SQL for the order-independent money sum: exact at ten decimal places, returned as double."""
    return (
        f"CASE WHEN count(*) FILTER (WHERE isnan({x}) OR abs({x}) >= 1e27) > 0 THEN sum({x}) "
        f"ELSE coalesce(CAST(sum(TRY_CAST({x} AS DECIMAL(38,10))) AS DOUBLE), sum({x})) END"
    )


def sql_label(c: str) -> str:
    """SQL for label normalisation: NFC, trimmed, lower case."""
    return f"nfc_normalize(lower(trim(nfc_normalize({c}))))"


# Typed, cleaned and joined feeds as SQL common table expressions.
CONFORMED_FEEDS_SQL = f"""
typed_orders AS (
  SELECT order_id, customer_id, order_date, status,
         {sql_decimal('total_amount')} AS total_amount,
         {sql_decimal('discount_pct')} AS discount_pct
  FROM order_feed),
typed_items AS (
  SELECT item_id, order_id, product_id, {sql_whole('quantity')} AS quantity,
         {sql_decimal('unit_price')} AS unit_price, category
  FROM order_item_feed),
typed_returns AS (
  SELECT return_id, order_id, return_date, reason, {sql_decimal('refund_amount')} AS refund_amount
  FROM return_feed),
cleaned_orders AS (
  SELECT order_id, customer_id, {sql_day('order_date')} AS order_date, status, total_amount,
         coalesce(discount_pct, 0.0) AS discount_pct,
         coalesce(total_amount < 0, false) AS is_negative_amount
  FROM (SELECT DISTINCT * FROM typed_orders)
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL),
cleaned_customers AS (
  SELECT customer_id, {sql_day('signup_date')} AS signup_date, country,
         lower(customer_tier) AS customer_tier, email
  FROM (SELECT DISTINCT * FROM customer_feed)),
cleaned_items AS (SELECT DISTINCT * FROM typed_items),
cleaned_returns AS (
  SELECT return_id, order_id, {sql_day('return_date')} AS return_date, reason, refund_amount
  FROM (SELECT DISTINCT * FROM typed_returns)),
order_keys AS (SELECT DISTINCT order_id FROM cleaned_orders),
matched_items AS (
  SELECT * FROM cleaned_items WHERE order_id IN (SELECT order_id FROM order_keys)),
orphan_items AS (
  SELECT * FROM cleaned_items
  WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM order_keys)),
orphan_returns AS (
  SELECT * FROM cleaned_returns
  WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM order_keys)),
orders_with_customers AS (
  SELECT o.order_id, o.customer_id, o.order_date, o.status, o.total_amount, o.discount_pct,
         o.is_negative_amount, c.signup_date, c.country, c.customer_tier, c.email
  FROM cleaned_orders o LEFT JOIN cleaned_customers c ON o.customer_id = c.customer_id),
orders_with_items AS (
  SELECT o.order_id, o.customer_id, o.order_date, o.status, o.total_amount, o.discount_pct,
         o.is_negative_amount, i.item_id, i.product_id, i.quantity, i.unit_price, i.category
  FROM cleaned_orders o JOIN cleaned_items i ON o.order_id = i.order_id),
enriched_lines AS (
  SELECT DISTINCT oc.order_id, oc.customer_id, oc.order_date, oc.status, oc.total_amount,
         oc.discount_pct, oc.is_negative_amount, oc.signup_date, oc.country, oc.customer_tier,
         oc.email, m.item_id, m.product_id, m.quantity, m.unit_price, m.category,
         oc.total_amount * (1 - oc.discount_pct / 100) AS net_amount,
         CAST(year(oc.order_date) AS INTEGER) AS order_year,
         CAST(month(oc.order_date) AS INTEGER) AS order_month,
         oc.is_negative_amount AS negative_amount
  FROM orders_with_customers oc JOIN matched_items m ON oc.order_id = m.order_id),
order_facts AS (
  SELECT DISTINCT o.order_id, o.customer_id, o.order_date, o.status, o.total_amount,
         o.discount_pct, o.is_negative_amount, c.country, c.customer_tier, c.signup_date,
         o.total_amount * (1 - o.discount_pct / 100) AS net_amount,
         CAST(year(o.order_date) AS INTEGER) AS order_year,
         CAST(month(o.order_date) AS INTEGER) AS order_month
  FROM cleaned_orders o
  LEFT JOIN (SELECT DISTINCT customer_id, country, customer_tier, signup_date FROM cleaned_customers) c
    ON o.customer_id = c.customer_id),
orders_with_returns AS (
  SELECT e.order_id, e.item_id, e.customer_id, e.net_amount,
         r.return_id, r.return_date, r.reason, r.refund_amount
  FROM enriched_lines e LEFT JOIN cleaned_returns r ON e.order_id = r.order_id),
returned_keys AS (SELECT DISTINCT order_id FROM cleaned_returns WHERE order_id IS NOT NULL)
"""


def with_feeds(select: str) -> str:
    """A complete SQL statement: the conformed feeds, then ``select``."""
    return f"WITH {CONFORMED_FEEDS_SQL.strip()}\n{select.strip()}\n"
