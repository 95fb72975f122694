"""Entry points for the keyed relations between feeds and the fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.plans.common import load_model, with_feeds


def orphan_items(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned items whose order is not among the cleaned orders."""
    return load_model(spark, folder).orphan_items


ORPHAN_ITEMS_SQL = with_feeds("SELECT * FROM orphan_items")


def orphan_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned claims whose order is not among the cleaned orders."""
    return load_model(spark, folder).orphan_returns


ORPHAN_RETURNS_SQL = with_feeds("SELECT * FROM orphan_returns")


def matched_items(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned items whose order exists, each once."""
    return load_model(spark, folder).matched_items


MATCHED_ITEMS_SQL = with_feeds("SELECT * FROM matched_items")


def orders_with_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned orders with customer attributes, unknown customers kept."""
    return load_model(spark, folder).orders_with_customers


ORDERS_WITH_CUSTOMERS_SQL = with_feeds("SELECT * FROM orders_with_customers")


def orders_with_items(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned orders paired with their cleaned items."""
    return load_model(spark, folder).orders_with_items


ORDERS_WITH_ITEMS_SQL = with_feeds("SELECT * FROM orders_with_items")


def enriched_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line-grain fact table: order, customer record and item per row."""
    return load_model(spark, folder).enriched_lines


ENRICHED_LINES_SQL = with_feeds("SELECT * FROM enriched_lines")


def order_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Order-grain fact table: each cleaned order with its customer profile."""
    return load_model(spark, folder).order_facts


ORDER_FACTS_SQL = with_feeds("SELECT * FROM order_facts")


def enriched_all_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order facts with their items, orders without items kept."""
    return load_model(spark, folder).enriched_all_orders


ENRICHED_ALL_ORDERS_SQL = with_feeds(
    """
SELECT DISTINCT f.*, m.item_id, m.product_id, m.quantity, m.unit_price, m.category
FROM order_facts f LEFT JOIN matched_items m ON f.order_id = m.order_id
"""
)


def orders_with_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched lines with their orders' claims, unreturned lines kept."""
    return load_model(spark, folder).orders_with_returns


ORDERS_WITH_RETURNS_SQL = with_feeds("SELECT * FROM orders_with_returns")


def refund_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Claims refunding strictly more than their order's net amount."""
    return load_model(spark, folder).refund_anomalies


REFUND_ANOMALIES_SQL = with_feeds(
    """
SELECT DISTINCT r.return_id, r.order_id, f.customer_id, r.return_date, r.refund_amount, f.net_amount
FROM (SELECT DISTINCT * FROM cleaned_returns) r JOIN order_facts f ON r.order_id = f.order_id
WHERE r.refund_amount > f.net_amount
"""
)
