"""Conformed feeds and the fact tables built from them.

:class:`OrderModel` wires the four raw feeds through typing and cleaning into
the order-level and line-level fact tables.  Every attribute is a lazy
DataFrame; nothing runs until a caller acts on one.

Deduplicated fact tables are built from deduplicated inputs: a join of
distinct inputs whose output keeps every input column is itself distinct,
so the wide fact rows never need a shuffle of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cached_property

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions import net_amount
from basketry.operators import conform
from basketry.operators.joins import matched, unmatched
from basketry.sources.feeds import CUSTOMERS, ITEMS, ORDERS, RETURNS, FeedSpec, Feeds

ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_date",
    "status",
    "total_amount",
    "discount_pct",
    "is_negative_amount",
)
CUSTOMER_ATTRIBUTES = ("signup_date", "country", "customer_tier", "email")
ITEM_COLUMNS = ("item_id", "product_id", "quantity", "unit_price", "category")
RETURN_COLUMNS = ("return_id", "return_date", "reason", "refund_amount")


def with_calendar(df: DataFrame) -> DataFrame:
    """Adds net_amount, order_year and order_month."""
    return df.withColumns(
        {
            "net_amount": net_amount(),
            "order_year": F.year("order_date"),
            "order_month": F.month("order_date"),
        }
    )


def orders_with_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each order once per customer record of its customer_id, or once with NULL attributes."""
    return orders.join(customers, "customer_id", "left").select(*ORDER_COLUMNS, *CUSTOMER_ATTRIBUTES)


def orders_with_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each order paired with each item of its order_id; orders without items drop out."""
    return orders.join(items.select("order_id", *ITEM_COLUMNS), "order_id", "inner").select(
        *ORDER_COLUMNS, *ITEM_COLUMNS
    )


def enriched_lines(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Order × customer record × item rows with net amount and calendar columns.

    With distinct inputs the output is distinct.  The order's whole amount
    repeats on each of its lines (line grain).
    """
    lines = orders_with_customers(orders, customers).join(
        items.select("order_id", *ITEM_COLUMNS), "order_id", "inner"
    )
    return with_calendar(lines).select(
        *ORDER_COLUMNS,
        *CUSTOMER_ATTRIBUTES,
        *ITEM_COLUMNS,
        "net_amount",
        "order_year",
        "order_month",
        F.col("is_negative_amount").alias("negative_amount"),
    )


def order_facts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per distinct cleaned order and customer profile, orders without items kept."""
    profile = customers.select("customer_id", "country", "customer_tier", "signup_date").distinct()
    facts = orders.join(profile, "customer_id", "left")
    return with_calendar(facts).select(
        *ORDER_COLUMNS,
        "country",
        "customer_tier",
        "signup_date",
        "net_amount",
        "order_year",
        "order_month",
    )


def enriched_all_orders(facts: DataFrame, items: DataFrame) -> DataFrame:
    """Order facts with their items; an order without items keeps one row with NULL item columns."""
    return facts.join(items.select("order_id", *ITEM_COLUMNS), "order_id", "left").select(
        *facts.columns, *ITEM_COLUMNS
    )


def orders_with_returns(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Each line once per return claim of its order, or once with NULL claim columns."""
    return lines.select("order_id", "item_id", "customer_id", "net_amount").join(
        returns.select("order_id", *RETURN_COLUMNS), "order_id", "left"
    )


def refund_anomalies(returns: DataFrame, facts: DataFrame) -> DataFrame:
    """Claims whose refund is strictly larger than their order's net amount, each tested alone."""
    pairs = returns.select("order_id", "return_id", "return_date", "refund_amount").join(
        facts.select("order_id", "customer_id", "net_amount"), "order_id", "inner"
    )
    return (
        pairs.where(F.col("refund_amount") > F.col("net_amount"))
        .select("return_id", "order_id", "customer_id", "return_date", "refund_amount", "net_amount")
        .distinct()
    )


class OrderModel:
    """The shop's feeds, typed, cleaned and joined into fact tables, all lazily.

    ``distinct_rows`` optionally holds each feed's typed rows with exact
    repeats removed, already stored or cached (see :func:`staged_model` and
    :func:`cached_model`); cleaning then starts from those instead of typing
    and deduplicating the raw feeds again.
    """

    def __init__(self, feeds: Feeds, distinct_rows: Feeds | None = None):
        self.feeds = feeds
        self.distinct_rows = distinct_rows

    # typed feeds
    @cached_property
    def typed_orders(self) -> DataFrame:
        return conform.typed(self.feeds.orders, ORDERS)

    @cached_property
    def typed_items(self) -> DataFrame:
        return conform.typed(self.feeds.items, ITEMS)

    @cached_property
    def typed_returns(self) -> DataFrame:
        return conform.typed(self.feeds.returns, RETURNS)

    # rejects
    @cached_property
    def rejected_orders(self) -> DataFrame:
        return conform.rejected(self.typed_orders, ORDERS)

    @cached_property
    def rejected_items(self) -> DataFrame:
        return conform.rejected(self.typed_items, ITEMS)

    @cached_property
    def rejected_returns(self) -> DataFrame:
        return conform.rejected(self.typed_returns, RETURNS)

    # cleaned feeds, repeats as the cleaning leaves them
    def _cleaned(self, typed_rows: DataFrame, spec: FeedSpec, feed: str) -> DataFrame:
        if self.distinct_rows is None:
            return conform.cleaned(typed_rows, spec)
        return conform.normalise_rows(getattr(self.distinct_rows, feed), spec)

    def _cleaned_set(self, typed_rows: DataFrame, spec: FeedSpec, feed: str) -> DataFrame:
        if self.distinct_rows is None:
            return conform.cleaned_set(typed_rows, spec)
        return conform.cleaned_set(getattr(self.distinct_rows, feed), spec)

    @cached_property
    def cleaned_orders(self) -> DataFrame:
        return self._cleaned(self.typed_orders, ORDERS, "orders")

    @cached_property
    def cleaned_customers(self) -> DataFrame:
        return self._cleaned(self.feeds.customers, CUSTOMERS, "customers")

    @cached_property
    def cleaned_items(self) -> DataFrame:
        return self._cleaned(self.typed_items, ITEMS, "items")

    @cached_property
    def cleaned_returns(self) -> DataFrame:
        return self._cleaned(self.typed_returns, RETURNS, "returns")

    # each distinct cleaned row once
    @cached_property
    def order_set(self) -> DataFrame:
        return self._cleaned_set(self.typed_orders, ORDERS, "orders")

    @cached_property
    def customer_set(self) -> DataFrame:
        return self._cleaned_set(self.feeds.customers, CUSTOMERS, "customers")

    @cached_property
    def return_set(self) -> DataFrame:
        return self._cleaned_set(self.typed_returns, RETURNS, "returns")

    @cached_property
    def order_ids(self) -> DataFrame:
        """Distinct order_ids of cleaned orders."""
        return self.order_set.select("order_id").distinct()

    @cached_property
    def net_orders(self) -> DataFrame:
        """Distinct cleaned orders with their net amount, each once however many records its customer has."""
        return self.order_set.select(
            "*",
            net_amount().alias("net_amount"),
            F.year("order_date").alias("order_year"),
            F.month("order_date").alias("order_month"),
        )

    @cached_property
    def order_keys(self) -> DataFrame:
        """The order_id of every order that cleaning keeps, repeats included: enough to look ids up."""
        orders = self.typed_orders if self.distinct_rows is None else self.distinct_rows.orders
        return orders.dropna(subset=list(ORDERS.require)).select("order_id")

    @cached_property
    def order_rows(self) -> DataFrame:
        """Cleaned orders with exact repeats left in, for results that repeats cannot change."""
        return conform.normalise_rows(self.typed_orders, ORDERS)

    # keyed relations between feeds
    def _items_by_order(self, pick: Callable[[DataFrame, DataFrame, str], DataFrame]) -> DataFrame:
        """Cleaned items picked by whether their order is among the cleaned ones.

        They are picked before repeats are removed: repeats share an order_id,
        so they meet in the shuffle by order and need none of their own.
        """
        if self.distinct_rows is not None:
            return pick(self.cleaned_items, self.order_keys, "order_id")
        return conform.cleaned(pick(self.typed_items, self.order_keys, "order_id"), ITEMS)

    @cached_property
    def orphan_items(self) -> DataFrame:
        return self._items_by_order(unmatched)

    @cached_property
    def matched_items(self) -> DataFrame:
        return self._items_by_order(matched)

    @cached_property
    def matched_item_rows(self) -> DataFrame:
        """Matched items with exact repeats left in, for results that repeats cannot change."""
        return matched(conform.normalise_rows(self.typed_items, ITEMS), self.order_keys, "order_id")

    @cached_property
    def orphan_returns(self) -> DataFrame:
        return unmatched(self.cleaned_returns, self.order_keys, "order_id")

    @cached_property
    def orders_with_customers(self) -> DataFrame:
        return orders_with_customers(self.cleaned_orders, self.cleaned_customers)

    @cached_property
    def orders_with_items(self) -> DataFrame:
        return orders_with_items(self.cleaned_orders, self.cleaned_items)

    # fact tables
    @cached_property
    def enriched_lines(self) -> DataFrame:
        if self.distinct_rows is not None:
            return enriched_lines(self.order_set, self.customer_set, self.cleaned_items)
        # Items dealt by order have their repeats removed and are joined without another shuffle.
        items = conform.cleaned(self.typed_items.repartition("order_id"), ITEMS)
        return enriched_lines(self.order_set, self.customer_set, items)

    @cached_property
    def order_facts(self) -> DataFrame:
        return order_facts(self.order_set, self.customer_set)

    @cached_property
    def enriched_all_orders(self) -> DataFrame:
        return enriched_all_orders(self.order_facts, self.cleaned_items)

    @cached_property
    def orders_with_returns(self) -> DataFrame:
        return orders_with_returns(self.enriched_lines, self.cleaned_returns)

    @cached_property
    def refund_anomalies(self) -> DataFrame:
        return refund_anomalies(self.return_set, self.order_facts)


def staged_model(model: OrderModel, root: str) -> OrderModel:
    """Store each feed's typed, distinct rows under ``root`` and return a model built on them.

    A job that derives many datasets from the same feeds types and
    deduplicates each feed once here, instead of once per dataset.  The stored
    tables also cut the lineage: a lost executor costs the stage it was
    running, not a replay of the raw feeds.  Rejects still come from the raw
    feeds, because they keep repeats.  The four writes are independent Spark
    jobs and run concurrently, so small feeds do not leave the cluster idle;
    they keep the caller's job group and scheduler pool.
    """
    spark = model.feeds.orders.sparkSession
    typed = Feeds(
        orders=model.typed_orders,
        customers=model.feeds.customers,
        items=model.typed_items,
        returns=model.typed_returns,
    )

    def store(feed: str, frame: DataFrame) -> DataFrame:
        path = f"{root.rstrip('/')}/{feed}"
        conform.exact_dedup(frame).write.mode("overwrite").parquet(path)
        return spark.read.schema(frame.schema).parquet(path)

    with ThreadPoolExecutor(max_workers=len(typed)) as pool:
        stored = dict(zip(typed._fields, pool.map(inheritable_thread_target(spark)(store), typed._fields, typed)))
    return OrderModel(model.feeds, Feeds(**stored))


@contextmanager
def cached_model(model: OrderModel) -> Iterator[OrderModel]:
    """A model built on each feed's typed, distinct rows, which executors keep while the block runs.

    Rows are dealt and sorted by the key they are joined on, orders, items
    and claims all by ``order_id``, so those meet without another shuffle.
    Nothing is stored outside the executors, who put on their own disks what
    their memory doesn't hold.
    """
    parts = int(model.feeds.orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def kept(rows: DataFrame, key: str) -> DataFrame:
        dealt = rows.repartition(parts, key)
        return conform.exact_dedup(dealt).sortWithinPartitions(key).persist(StorageLevel.MEMORY_AND_DISK)

    rows = Feeds(
        orders=kept(model.typed_orders, "order_id"),
        customers=kept(model.feeds.customers, "customer_id"),
        items=kept(model.typed_items, "order_id"),
        returns=kept(model.typed_returns, "order_id"),
    )
    try:
        yield OrderModel(model.feeds, rows)
    finally:
        for frame in rows:
            frame.unpersist()
