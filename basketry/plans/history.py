"""Entry points for reports on arrivals, tier history and claimed lines, and the erasure of customers."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import history
from basketry.operators.joins import unmatched
from basketry.plans.common import load_model, read_stored, sql_day, sql_decimal, sql_label, sql_whole, with_feeds
from basketry.sources.storage import run_folder


def revenue_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Each order month's orders and revenue as they were known at the end of every later month."""
    return history.revenue_as_known(read_stored(spark, folder, "order_arrival_feed"))


DATED_ARRIVALS_SQL = f"""
  SELECT arrival_id, arrived_on, order_id, {sql_day('order_date')} AS order_date,
         {sql_decimal('total_amount')} * (1 - coalesce({sql_decimal('discount_pct')}, 0) / 100) AS net
  FROM order_arrival_feed
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND {sql_day('order_date')} IS NOT NULL"""

REVENUE_AS_KNOWN_SQL = f"""
WITH a AS ({DATED_ARRIVALS_SQL}),
m AS (SELECT DISTINCT CAST(date_trunc('month', arrived_on) AS DATE) AS as_of_month FROM a),
known AS (
  SELECT m.as_of_month, a.order_date, a.net,
         row_number() OVER (PARTITION BY as_of_month, order_id ORDER BY arrived_on DESC, arrival_id DESC) AS k
  FROM m JOIN a ON a.arrived_on < m.as_of_month + INTERVAL 1 MONTH)
SELECT as_of_month, CAST(date_trunc('month', order_date) AS DATE) AS order_month, count(*) AS orders,
       sum(net) FILTER (WHERE NOT isnan(net)) AS net_revenue
FROM known WHERE k = 1 GROUP BY ALL
"""


def revenue_by_tier_at_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue by the tier that customers held on the day they ordered.

    The tier history is written first, one row per customer and period, and
    the report reads it back.
    """
    periods = history.tier_history(read_stored(spark, folder, "customer_change_feed"))
    path = f"{run_folder(spark, 'revenue_by_tier_at_purchase')}/tier_history"
    periods.write.parquet(path)
    stored = spark.read.schema(periods.schema).parquet(path)
    return history.revenue_by_tier_at_purchase(load_model(spark, folder).net_orders, stored)


REVENUE_BY_TIER_AT_PURCHASE_SQL = with_feeds(
    f"""
, o AS (SELECT row_number() OVER () AS n, * FROM (SELECT DISTINCT * FROM cleaned_orders WHERE order_date IS NOT NULL)),
  s AS (
    SELECT o.*, c.operation, c.customer_tier,
           row_number() OVER (PARTITION BY n ORDER BY changed_on DESC NULLS LAST, change_id DESC) AS k
    FROM o LEFT JOIN customer_change_feed c ON c.customer_id = o.customer_id AND c.changed_on <= o.order_date),
  t AS (
    SELECT order_id, order_date, total_amount * (1 - discount_pct / 100) AS net,
           CASE WHEN operation <> 'delete' THEN {sql_label('customer_tier')} END AS tier
    FROM s WHERE k = 1)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, tier, count(DISTINCT order_id) AS orders,
       sum(net) FILTER (WHERE NOT isnan(net)) AS net_revenue
FROM t GROUP BY ALL
"""
)


def refund_line_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Claimed quantity and money per order line against what was bought.

    Claim lines that name no known order line are written to a table of their own.
    """
    claims = history.typed_claim_lines(read_stored(spark, folder, "return_line_feed"))
    items = load_model(spark, folder).typed_items
    unmatched(claims, items, "item_id").write.parquet(f"{run_folder(spark, 'refund_line_audit')}/unknown_lines")
    return history.refund_line_audit(claims, items)


REFUND_LINE_AUDIT_SQL = with_feeds(
    f"""
, c AS (SELECT item_id, {sql_whole('quantity')} AS quantity, {sql_decimal('refund_amount')} AS refund FROM return_line_feed),
  claimed AS (
    SELECT item_id, count(*) AS claims, CAST(sum(quantity) AS BIGINT) AS claimed_quantity,
           sum(refund) FILTER (WHERE NOT isnan(refund)) AS refunded
    FROM c GROUP BY item_id),
  bought AS (
    SELECT item_id, min({sql_label('category')}) AS category, max(quantity) AS bought_quantity,
           max(quantity * unit_price) FILTER (WHERE NOT isnan(unit_price)) AS line_value
    FROM cleaned_items GROUP BY item_id)
SELECT item_id, category, claims, claimed_quantity, refunded, bought_quantity, line_value,
       coalesce(claimed_quantity > bought_quantity, false) OR coalesce(refunded > line_value + 0.005, false) AS over_claimed
FROM claimed JOIN bought USING (item_id)
"""
)

CHANGES, CUSTOMER_RECORDS, CUSTOMER_ORDERS = "customer_change_feed", "customer_feed", "order_feed"


def erase_customers(spark: SparkSession, root: str, new_root: str) -> DataFrame:
    """Write the tables ``<root>/<table>`` to ``new_root`` without deleted customers; returns what changed per table.

    Their records and earlier changes are removed, and their orders go to a
    pseudonym.  It is a digest of the id and a random key that exists only
    during this run, so nobody can find an order by hashing known ids.  The
    deletions themselves stay.

    The old tables are only read.  Once this returns, readers can switch to
    the new folder and the old one can be retired; a run that was cut short is
    repeated into another folder.  Nothing is stored besides the new tables,
    so no other copy of an erased id is left behind.
    """
    changes = spark.read.parquet(f"{root}/{CHANGES}")
    erased = history.erased_customers(changes).withColumn("_erased", F.lit(True))
    pseudonym = F.concat(F.lit("erased-"), F.sha2(F.concat(F.lit(secrets.token_hex(32)), "customer_id"), 256))

    report = []
    for table in (CUSTOMER_ORDERS, CUSTOMER_RECORDS, CHANGES):
        rows = spark.read.parquet(f"{root}/{table}")
        hit = F.coalesce("_erased", F.lit(False))
        if table == CHANGES:
            hit = hit & (F.col("operation") != "delete")
        marked = rows.join(erased, "customer_id", "left").withColumn("_erased", hit)
        customers = F.countDistinct(F.when(F.col("_erased"), F.col("customer_id")))
        before, gone, people = marked.agg(F.count(F.lit(1)), F.count_if("_erased"), customers).first()
        if table == CUSTOMER_ORDERS:
            kept = marked.withColumn("customer_id", F.when(F.col("_erased"), pseudonym).otherwise(F.col("customer_id")))
        else:
            kept = marked.where(~F.col("_erased"))
        kept.select(*rows.columns).write.parquet(f"{new_root}/{table}")
        report.append((table, before, spark.read.parquet(f"{new_root}/{table}").count(), gone, people))
    columns = "dataset string, rows_before long, rows_after long, rows_erased long, customers_erased long"
    return spark.createDataFrame(report, columns)


def customer_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Store orders, customers and their changes as tables, then write them anew without deleted customers."""
    root = run_folder(spark, "customer_erasure")
    for table in (CHANGES, CUSTOMER_RECORDS, CUSTOMER_ORDERS):
        read_stored(spark, folder, table).write.parquet(f"{root}/before/{table}")
    return erase_customers(spark, f"{root}/before", f"{root}/after")


CUSTOMER_ERASURE_SQL = """
WITH last AS (
  SELECT customer_id, operation, row_number() OVER (PARTITION BY customer_id ORDER BY changed_on DESC, change_id DESC) AS k
  FROM customer_change_feed WHERE customer_id IS NOT NULL),
e AS (SELECT customer_id AS id FROM last WHERE k = 1 AND operation = 'delete')
SELECT 'order_feed' AS dataset, count(*) AS rows_before, count(*) AS rows_after, count(id) AS rows_erased,
       count(DISTINCT id) AS customers_erased FROM order_feed LEFT JOIN e ON customer_id = id
UNION ALL
SELECT 'customer_feed', count(*), count(*) - count(id), count(id), count(DISTINCT id)
FROM customer_feed LEFT JOIN e ON customer_id = id
UNION ALL
SELECT 'customer_change_feed', count(*), count(*) - count(id), count(id), count(DISTINCT id)
FROM customer_change_feed LEFT JOIN e ON customer_id = id AND operation <> 'delete'
"""
