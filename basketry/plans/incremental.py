"""Monthly revenue kept current from new arrivals, by signed differences to stored totals.

Each delivery leaves three tables in the store: the newest version of each
of its orders, the orders whose counted version it changed, with the version
they had before, and the new totals of the months that these changes touch.
All follow from the delivery and the
entries of earlier deliveries alone.  So a delivery that failed half-way, or
comes again, is simply applied again and leaves the same entries.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketry.functions import net_amount
from basketry.operators.history import dated_arrivals
from basketry.plans.common import read_stored
from basketry.plans.history import DATED_ARRIVALS_SQL
from basketry.sources.storage import run_folder
from basketry.streaming.io import read_output, settings

MONEY = "decimal(38,10)"
VERSION = f"struct<order_month: date, net: {MONEY}>"
NEWEST = f"order_id string, arrived struct<day: date, id: long>, version {VERSION}, delivery string"
CHANGES = f"order_id string, arrived struct<day: date, id: long>, version {VERSION}, before {VERSION}, delivery string"
# Few stored entries are of orders in a new delivery.  A Bloom filter of its order ids, of bounded size, drops
# nearly all others where they are read, so they are not shuffled to find that out.
FILTER_ENTRIES = {
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1TB",
}
TOTALS = f"order_month date, orders long, priced long, revenue {MONEY}, delivery string"


@lru_cache
def _schema(columns: str) -> StructType:
    return StructType.fromDDL(columns)


def _entries(spark: SparkSession, store: str, table: str, columns: str, until: str) -> DataFrame:
    """The entries that deliveries before ``until`` left."""
    return read_output(spark, f"{store}/{table}", _schema(columns)).where(F.col("delivery") < until)


def _current_totals(totals: DataFrame) -> DataFrame:
    newest = F.max_by(F.struct("orders", "priced", "revenue"), "delivery")
    return totals.groupBy("order_month").agg(newest.alias("t")).select("order_month", "t.*")


def _changed(spark: SparkSession, store: str, delivery: str) -> DataFrame:
    """Orders that the stored ``newest`` versions of a delivery change, with the version counted before."""
    # Read by an equality, which Spark takes for selective: only then does it make a Bloom filter of the ids.
    new = read_output(spark, f"{store}/newest", _schema(NEWEST)).where(F.col("delivery") == delivery).drop("delivery")
    counted = _entries(spark, store, "changes", CHANGES, delivery).join(new.select("order_id"), "order_id", "left_semi")
    known = counted.groupBy("order_id").agg(F.max("arrived").alias("known"), F.max_by("version", "arrived").alias("before"))
    changed = new.join(known, "order_id", "left").where(F.col("known").isNull() | (F.col("arrived") > F.col("known")))
    return changed.select("order_id", "arrived", "version", "before")


def apply_delivery(arrivals: DataFrame, delivery: str, store: str) -> None:
    """Bring the stored totals up to date with one delivery of dated order arrivals.

    ``delivery`` names it; names sort in the order in which deliveries
    arrive.  An order counts with the version that arrived last.  Amounts are
    added exactly, at ten decimal places, so differences leave no remainder.
    """
    spark = arrivals.sparkSession
    net = F.when(~F.isnan(net_amount()), net_amount()).try_cast(MONEY)
    version = F.struct(F.trunc("order_date", "month").alias("order_month"), net.alias("net"))
    arrived = F.struct(F.col("arrived_on").alias("day"), F.col("arrival_id").alias("id"))
    new = arrivals.groupBy("order_id").agg(F.max(arrived).alias("arrived"), F.max_by(version, arrived).alias("version"))
    new.write.mode("overwrite").parquet(f"{store}/newest/delivery={delivery}")

    path = f"{store}/changes/delivery={delivery}"
    with settings(spark, FILTER_ENTRIES):
        changed = _changed(spark, store, delivery)
        changed.write.mode("overwrite").parquet(path)

    both = F.array(F.struct(F.lit(1).alias("sign"), F.col("version").alias("v")), F.struct(F.lit(-1).alias("sign"), F.col("before").alias("v")))
    differences = (
        spark.read.schema(changed.select("version", "before").schema)
        .parquet(path)
        .select(F.explode(both).alias("d"))
        .where(F.col("d.v").isNotNull())
        .groupBy(F.col("d.v.order_month").alias("order_month"))
        .agg(
            F.sum("d.sign").alias("orders"),
            F.sum(F.when(F.col("d.v.net").isNotNull(), F.col("d.sign")).otherwise(0)).alias("priced"),
            F.coalesce(F.sum(F.when(F.col("d.sign") > 0, F.col("d.v.net")).otherwise(-F.col("d.v.net"))), F.lit(0)).alias("revenue"),
        )
    )
    stored = _current_totals(_entries(spark, store, "totals", TOTALS, delivery))
    old, new_months = stored.alias("s"), differences.alias("n")
    updated = new_months.join(old, "order_month", "left").select(
        "order_month",
        *((F.col(f"n.{c}") + F.coalesce(f"s.{c}", F.lit(0))).alias(c) for c in ("orders", "priced")),
        (F.col("n.revenue") + F.coalesce("s.revenue", F.lit(0))).cast(MONEY).alias("revenue"),
    )
    updated.write.mode("overwrite").parquet(f"{store}/totals/delivery={delivery}")


def monthly_revenue(spark: SparkSession, store: str) -> DataFrame:
    """Orders and net revenue per order month, from the stored totals; months without an order have no row."""
    totals = _current_totals(read_output(spark, f"{store}/totals", _schema(TOTALS)))
    revenue = F.when(F.col("priced") > 0, F.col("revenue").cast("double"))
    return totals.where(F.col("orders") > 0).select("order_month", "orders", revenue.alias("net_revenue"))


def incremental_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue after all monthly deliveries of arrivals, each applied to the totals before it."""
    arrivals = dated_arrivals(read_stored(spark, folder, "order_arrival_feed"))
    store = run_folder(spark, "monthly_revenue")
    month = F.trunc("arrived_on", "month")
    # The calendar bounds the number of deliveries.
    for row in arrivals.select(month.alias("month")).distinct().orderBy("month").collect():
        following = F.add_months(F.lit(row.month), 1)
        delivery = arrivals.where((F.col("arrived_on") >= F.lit(row.month)) & (F.col("arrived_on") < following))
        apply_delivery(delivery, row.month.isoformat(), store)
    return monthly_revenue(spark, store)


INCREMENTAL_MONTHLY_REVENUE_SQL = f"""
WITH a AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY arrived_on DESC, arrival_id DESC) AS k
           FROM ({DATED_ARRIVALS_SQL}))
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, count(*) AS orders,
       sum(net) FILTER (WHERE NOT isnan(net)) AS net_revenue
FROM a WHERE k = 1 GROUP BY ALL
"""
