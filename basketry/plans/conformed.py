"""Entry points for typing, reject reporting and cleaning of the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.functions import net_amount as net_amount_of
from basketry.operators import conform
from basketry.plans.common import load_model, sql_day, with_feeds
from basketry.sources.feeds import ORDERS, read_feed


def multi_format_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order day text beside its parsed date."""
    return conform.multi_format_dates(read_feed(spark, folder, ORDERS), "order_date")


MULTI_FORMAT_DATES_SQL = f"SELECT order_date AS order_date_text, {sql_day('order_date')} AS order_date FROM order_feed"


def typed_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order feed with total and discount typed as double."""
    return load_model(spark, folder).typed_orders


TYPED_ORDERS_SQL = with_feeds("SELECT * FROM typed_orders")


def typed_items(spark: SparkSession, folder: str) -> DataFrame:
    """Item feed with quantity typed as int and unit price as double."""
    return load_model(spark, folder).typed_items


TYPED_ITEMS_SQL = with_feeds("SELECT * FROM typed_items")


def typed_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Return feed with refund typed as double."""
    return load_model(spark, folder).typed_returns


TYPED_RETURNS_SQL = with_feeds("SELECT * FROM typed_returns")


def rejected_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Typed orders lacking a customer or a readable total."""
    return load_model(spark, folder).rejected_orders


REJECTED_ORDERS_SQL = with_feeds(
    "SELECT * FROM typed_orders WHERE customer_id IS NULL OR total_amount IS NULL"
)


def rejected_items(spark: SparkSession, folder: str) -> DataFrame:
    """Typed items lacking a readable quantity or unit price."""
    return load_model(spark, folder).rejected_items


REJECTED_ITEMS_SQL = with_feeds("SELECT * FROM typed_items WHERE quantity IS NULL OR unit_price IS NULL")


def rejected_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Typed claims lacking a readable refund."""
    return load_model(spark, folder).rejected_returns


REJECTED_RETURNS_SQL = with_feeds("SELECT * FROM typed_returns WHERE refund_amount IS NULL")


def required_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Typed orders that carry both an order id and a customer id."""
    return conform.required_keys(load_model(spark, folder).typed_orders, ORDERS)


REQUIRED_KEYS_SQL = with_feeds(
    "SELECT * FROM typed_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL"
)


def negative_amount_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Typed orders flagged when their total is below zero."""
    return conform.negative_amount_flag(load_model(spark, folder).typed_orders)


NEGATIVE_AMOUNT_FLAG_SQL = with_feeds(
    "SELECT order_id, total_amount, coalesce(total_amount < 0, false) AS is_negative_amount FROM typed_orders"
)


def net_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned orders with their net amount after the percentage discount."""
    orders = load_model(spark, folder).cleaned_orders
    return orders.select("order_id", "total_amount", "discount_pct", net_amount_of().alias("net_amount"))


NET_AMOUNT_SQL = with_feeds(
    "SELECT order_id, total_amount, discount_pct, total_amount * (1 - discount_pct / 100) AS net_amount "
    "FROM cleaned_orders"
)


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Typed items with exact repeats removed."""
    return conform.exact_dedup(load_model(spark, folder).typed_items)


EXACT_DEDUP_SQL = with_feeds("SELECT DISTINCT * FROM typed_items")


def cleaned_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders typed, deduplicated, dated, keyed, defaulted and flagged."""
    return load_model(spark, folder).cleaned_orders


CLEANED_ORDERS_SQL = with_feeds("SELECT * FROM cleaned_orders")


def cleaned_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers deduplicated, signup dated and tier lower-cased."""
    return load_model(spark, folder).cleaned_customers


CLEANED_CUSTOMERS_SQL = with_feeds("SELECT * FROM cleaned_customers")


def cleaned_items(spark: SparkSession, folder: str) -> DataFrame:
    """Typed items with exact repeats removed."""
    return load_model(spark, folder).cleaned_items


CLEANED_ITEMS_SQL = with_feeds("SELECT * FROM cleaned_items")


def cleaned_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Typed claims deduplicated and dated."""
    return load_model(spark, folder).cleaned_returns


CLEANED_RETURNS_SQL = with_feeds("SELECT * FROM cleaned_returns")
