"""Whole batch runs: feeds in, every dataset written, a row count per dataset out.

The order batches keep every feed typed, deduplicated and dealt by its join
key on the executors while they run, write their fact table and read it back
for the reports that follow.  The datasets therefore share those rows instead
of each re-parsing, shuffling and joining the feeds.  The returns analysis
stores the typed feeds in a fresh folder under the session's
``spark.checkpoint.dir``.  The output root holds outputs only.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from basketry.operators import facts as fact_ops
from basketry.operators import quality, reports, returns
from basketry.operators.facts import OrderModel, cached_model, staged_model
from basketry.plans import conformed, facts as fact_sql, line_grain, order_grain
from basketry.plans import quality as quality_sql
from basketry.plans.common import load_model, with_feeds
from basketry.plans.quality import metrics_of
from basketry.plans.storage import CALENDAR_PARTITIONS
from basketry.sources.storage import (
    read_parquet_like,
    row_count,
    run_folder,
    scan_csv,
    write_csv,
    write_partitioned_parquet,
)


class _Outputs:
    """Writes datasets under one root and counts what each folder holds.

    :meth:`write` takes a wave of independent datasets and runs their writes
    as concurrent Spark jobs, so small reports share the cluster instead of
    queueing behind each other.  Each dataset is read back from its folder.
    """

    def __init__(self, spark: SparkSession, root: str, parallel: int = 4):
        self.spark = spark
        self.root = root
        self.parallel = parallel
        self.counts: dict[str, DataFrame] = {}

    def _csv(self, name: str, frame: DataFrame) -> DataFrame:
        path = f"{self.root}/{name}"
        write_csv(frame, path)
        return scan_csv(self.spark, path, frame.schema)

    def _parquet(self, name: str, frame: DataFrame) -> DataFrame:
        path = f"{self.root}/{name}"
        write_partitioned_parquet(frame, path, CALENDAR_PARTITIONS)
        return read_parquet_like(self.spark, path, frame.schema)

    def write(self, *datasets: tuple[str, str, DataFrame]) -> dict[str, DataFrame]:
        """Write (format, name, frame) datasets, format "csv" or "parquet"; returns them read back."""
        for _, name, _ in datasets:
            self.counts[name] = None
        writers = {"csv": self._csv, "parquet": self._parquet}
        # The writer threads keep the caller's job group, scheduler pool and session tags.
        write_one = inheritable_thread_target(self.spark)(lambda d: writers[d[0]](d[1], d[2]))
        with ThreadPoolExecutor(max_workers=self.parallel) as pool:
            backs = list(pool.map(write_one, datasets))
        for (_, name, _), back in zip(datasets, backs):
            self.counts[name] = row_count(back, name)
        return {name: back for (_, name, _), back in zip(datasets, backs)}

    def summary(self) -> DataFrame:
        return reduce(DataFrame.unionByName, self.counts.values())


def run_nightly_batch(model: OrderModel, root: str) -> DataFrame:
    """The original batch job at line grain, writing twelve datasets under ``root``.

    Returns one row per dataset folder with the rows read back from it.
    """
    spark = model.feeds.orders.sparkSession
    out = _Outputs(spark, root)
    with cached_model(model) as model:
        lines = out.write(
            ("csv", "rejected/orders", model.rejected_orders),
            ("csv", "rejected/order_items", model.rejected_items),
            ("csv", "rejected/returns", model.rejected_returns),
            ("csv", "output/orphaned_items", model.orphan_items),
            ("parquet", "output/final_parquet", model.enriched_lines),
        )["output/final_parquet"]
        joined = fact_ops.orders_with_returns(lines, model.cleaned_returns)
        out.write(
            ("csv", "output/dq_summary", quality.quality_summary(lines)),
            ("csv", "output/ranked_customers", reports.spend_rank_by_country(lines)),
            ("csv", "output/rolling_orders", reports.rolling_line_count(lines)),
            ("csv", "output/revenue_share", reports.monthly_category_share(lines)),
            ("csv", "output/category_return_rate", returns.return_rate_overall(joined)),
            ("csv", "output/tier_return_rate", returns.return_rate_by_customer(joined)),
            ("csv", "output/top_refund_customers", returns.top_refunds(returns.refund_totals(joined))),
        )
    return out.summary()


def nightly_order_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Run the line-grain batch job over the feeds in ``folder``."""
    return run_nightly_batch(load_model(spark, folder), run_folder(spark, "nightly_order_batch"))


def run_gated_batch(model: OrderModel, root: str, thresholds: Mapping[str, float] | None = None) -> DataFrame:
    """Order-grain batch job: the quality gate first, then every dataset under ``root``.

    Raises :class:`~basketry.operators.quality.QualityGateError` before
    writing anything when a check fails.  Returns rows per written folder.
    """
    spark = model.feeds.orders.sparkSession
    out = _Outputs(spark, root)
    with cached_model(model) as model:
        metrics = metrics_of(model)
        verdict = quality.enforce_gate(quality.quality_gate(metrics, thresholds))
        metrics = spark.createDataFrame([tuple(row[c] for c in metrics.columns) for row in verdict], metrics.schema)
        facts = out.write(
            ("csv", "rejected_orders", model.rejected_orders),
            ("csv", "rejected_items", model.rejected_items),
            ("csv", "rejected_returns", model.rejected_returns),
            ("csv", "orphan_items", model.orphan_items),
            ("csv", "orphan_returns", model.orphan_returns),
            ("parquet", "order_facts", model.order_facts),
        )["order_facts"]
        out.write(
            ("parquet", "enriched_all_orders", fact_ops.enriched_all_orders(facts, model.cleaned_items)),
            ("csv", "quality_metrics", metrics),
            ("csv", "spend_rank_by_country_order_grain", reports.spend_rank_by_country(facts)),
            ("csv", "rolling_order_count_order_grain", reports.rolling_order_count(model.cleaned_orders)),
            (
                "csv",
                "monthly_category_share_order_grain",
                reports.monthly_category_share_allocated(facts, model.matched_items),
            ),
            (
                "csv",
                "return_rate_overall_order_grain",
                returns.return_rate_overall_orders(model.order_set, model.cleaned_returns),
            ),
            (
                "csv",
                "return_rate_by_customer_order_grain",
                returns.return_rate_by_customer_orders(model.order_set, model.cleaned_returns),
            ),
            ("csv", "return_rate_by_category", returns.return_rate_by_category(model.orders_with_items, model.cleaned_returns)),
            ("csv", "return_rate_by_tier", returns.return_rate_by_tier(facts, model.cleaned_returns)),
            (
                "csv",
                "top_refunds_order_grain",
                returns.top_refunds(returns.refund_totals_orders(model.order_set, model.return_set)),
            ),
            ("csv", "refund_anomalies", fact_ops.refund_anomalies(model.return_set, facts)),
        )
    return out.summary()


def gated_order_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Run the gated order-grain batch job over the feeds in ``folder``."""
    return run_gated_batch(load_model(spark, folder), run_folder(spark, "gated_order_batch"))


def run_returns_analysis(model: OrderModel, root: str) -> DataFrame:
    """Lines joined to claims with refund and return flags; writes the rates and top refunders."""
    spark = model.feeds.orders.sparkSession
    staging = run_folder(spark, "staging")
    flagged = returns.flag_returns(staged_model(model, staging).orders_with_returns)
    # Three reports and the result read the joined rows, so the joins run once.
    flagged.write.parquet(f"{staging}/orders_with_returns")
    joined = read_parquet_like(spark, f"{staging}/orders_with_returns", flagged.schema)
    reports_by_name = {
        "return_rate_overall": returns.return_rate_overall(joined),
        "return_rate_by_customer": returns.return_rate_by_customer(joined),
        "top_refunds": returns.top_refunds(returns.refund_totals(joined)),
    }
    write_one = inheritable_thread_target(spark)(lambda item: write_csv(item[1], f"{root}/{item[0]}"))
    with ThreadPoolExecutor(max_workers=len(reports_by_name)) as pool:
        list(pool.map(write_one, reports_by_name.items()))
    return joined


def returns_analysis_job(spark: SparkSession, folder: str) -> DataFrame:
    """The returns analysis over the feeds in ``folder``."""
    return run_returns_analysis(load_model(spark, folder), run_folder(spark, "returns_analysis_job"))


def _row_counts_sql(statements: dict[str, str]) -> str:
    """One row per dataset with the row count of its statement."""
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS dataset, (SELECT count(*) FROM ({sql})) AS rows" for name, sql in statements.items()
    )


NIGHTLY_ORDER_BATCH_SQL = _row_counts_sql(
    {
        "rejected/orders": conformed.REJECTED_ORDERS_SQL,
        "rejected/order_items": conformed.REJECTED_ITEMS_SQL,
        "rejected/returns": conformed.REJECTED_RETURNS_SQL,
        "output/orphaned_items": fact_sql.ORPHAN_ITEMS_SQL,
        "output/final_parquet": fact_sql.ENRICHED_LINES_SQL,
        "output/dq_summary": line_grain.QUALITY_SUMMARY_SQL,
        "output/ranked_customers": line_grain.SPEND_RANK_BY_COUNTRY_SQL,
        "output/rolling_orders": line_grain.ROLLING_ORDER_COUNT_SQL,
        "output/revenue_share": line_grain.MONTHLY_CATEGORY_SHARE_SQL,
        "output/category_return_rate": line_grain.RETURN_RATE_OVERALL_SQL,
        "output/tier_return_rate": line_grain.RETURN_RATE_BY_CUSTOMER_SQL,
        "output/top_refund_customers": line_grain.TOP_REFUNDS_SQL,
    }
)

GATED_ORDER_BATCH_SQL = _row_counts_sql(
    {
        "rejected_orders": conformed.REJECTED_ORDERS_SQL,
        "rejected_items": conformed.REJECTED_ITEMS_SQL,
        "rejected_returns": conformed.REJECTED_RETURNS_SQL,
        "orphan_items": fact_sql.ORPHAN_ITEMS_SQL,
        "orphan_returns": fact_sql.ORPHAN_RETURNS_SQL,
        "order_facts": fact_sql.ORDER_FACTS_SQL,
        "enriched_all_orders": fact_sql.ENRICHED_ALL_ORDERS_SQL,
        "quality_metrics": quality_sql.QUALITY_METRICS_SQL,
        "spend_rank_by_country_order_grain": order_grain.SPEND_RANK_BY_COUNTRY_ORDER_GRAIN_SQL,
        "rolling_order_count_order_grain": order_grain.ROLLING_ORDER_COUNT_ORDER_GRAIN_SQL,
        "monthly_category_share_order_grain": order_grain.MONTHLY_CATEGORY_SHARE_ORDER_GRAIN_SQL,
        "return_rate_overall_order_grain": order_grain.RETURN_RATE_OVERALL_ORDER_GRAIN_SQL,
        "return_rate_by_customer_order_grain": order_grain.RETURN_RATE_BY_CUSTOMER_ORDER_GRAIN_SQL,
        "return_rate_by_category": order_grain.RETURN_RATE_BY_CATEGORY_SQL,
        "return_rate_by_tier": order_grain.RETURN_RATE_BY_TIER_SQL,
        "top_refunds_order_grain": order_grain.TOP_REFUNDS_ORDER_GRAIN_SQL,
        "refund_anomalies": fact_sql.REFUND_ANOMALIES_SQL,
    }
)

RETURNS_ANALYSIS_JOB_SQL = with_feeds(
    """
SELECT *, refund_amount > net_amount AS refund_exceeds_order, return_id IS NOT NULL AS is_returned
FROM orders_with_returns
"""
)
