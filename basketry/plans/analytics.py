"""Entry points for feed profiles, customer and basket analytics, approximate
reports and learned reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import approx, baskets, customers, learn, profiles
from basketry.plans.common import load_model, sql_label, sql_money_sum, with_feeds
from basketry.sources.feeds import ALL_FEEDS, CUSTOMERS, ITEMS, ORDERS, read_feed


def conflicting_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Keys held by several differing rows of a feed."""
    model = load_model(spark, folder)
    parts = [
        profiles.conflicting_keys("orders", model.typed_orders, ORDERS.key),
        profiles.conflicting_keys("customers", model.feeds.customers, CUSTOMERS.key),
        profiles.conflicting_keys("order_items", model.typed_items, ITEMS.key),
        profiles.conflicting_keys("returns", model.typed_returns, "return_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _conflicts_sql(feed: str, table: str, key: str) -> str:
    return (
        f"SELECT '{feed}' AS feed, {key} AS key_value, count(*) AS distinct_rows, sum(n) AS rows "
        f"FROM (SELECT *, count(*) AS n FROM {table} WHERE {key} IS NOT NULL GROUP BY ALL) "
        f"GROUP BY {key} HAVING count(*) >= 2"
    )


CONFLICTING_KEY_REPORT_SQL = with_feeds(
    "\nUNION ALL\n".join(
        [
            _conflicts_sql("orders", "typed_orders", "order_id"),
            _conflicts_sql("customers", "customer_feed", "customer_id"),
            _conflicts_sql("order_items", "typed_items", "item_id"),
            _conflicts_sql("returns", "typed_returns", "return_id"),
        ]
    )
)


def feed_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, blanks, distinct values and longest value of every raw feed column."""
    out = None
    for spec in ALL_FEEDS:
        part = profiles.column_profile(spec.table, read_feed(spark, folder, spec))
        out = part if out is None else out.unionByName(part)
    return out


FEED_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, column_name, count(*) AS rows,
       count(*) FILTER (WHERE value IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(value, '\\s*')) AS blanks,
       count(DISTINCT value) AS distinct_values, CAST(max(length(value)) AS INTEGER) AS max_length
FROM (FROM {table} UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
GROUP BY column_name"""
    for table in ("order_feed", "customer_feed", "order_item_feed", "return_feed")
)


def customer_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, first and last order day and total net spend per customer."""
    return customers.order_summary(load_model(spark, folder).order_set)


CUSTOMER_ORDER_SUMMARY_SQL = with_feeds(
    """
SELECT customer_id, count(DISTINCT order_id) AS orders, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date, sum(total_amount * (1 - discount_pct / 100)) AS total_net
FROM (SELECT DISTINCT * FROM cleaned_orders) GROUP BY customer_id
"""
)


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, gross and net revenue per order day."""
    return customers.daily_revenue(load_model(spark, folder).order_set)


DAILY_REVENUE_SQL = with_feeds(
    """
SELECT order_date, count(DISTINCT order_id) AS orders, sum(total_amount) AS gross_revenue,
       sum(total_amount * (1 - discount_pct / 100)) AS net_revenue
FROM (SELECT DISTINCT * FROM cleaned_orders) WHERE order_date IS NOT NULL GROUP BY order_date
"""
)


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Net revenue and orders rolled up from country, tier and year to a grand total."""
    return customers.revenue_rollup(load_model(spark, folder).order_facts)


REVENUE_ROLLUP_SQL = with_feeds(
    """
SELECT country, customer_tier, order_year,
       CAST(grouping(country) + grouping(customer_tier) + grouping(order_year) AS INTEGER) AS level,
       sum(net_amount) AS net_revenue, count(DISTINCT order_id) AS orders
FROM order_facts GROUP BY ROLLUP (country, customer_tier, order_year)
"""
)


def distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct customers and orders per order month."""
    return customers.distinct_by_month(load_model(spark, folder).cleaned_orders)


DISTINCT_CUSTOMERS_BY_MONTH_SQL = with_feeds(
    """
SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
       count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS orders
FROM cleaned_orders GROUP BY ALL
"""
)


def order_gap_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days since the same customer's previous order day, per dated order."""
    return customers.order_gaps(load_model(spark, folder).order_set)


ORDER_GAP_DAYS_SQL = with_feeds(
    """
, o AS (SELECT DISTINCT order_id, customer_id, order_date FROM cleaned_orders WHERE order_date IS NOT NULL),
  p AS (SELECT o.*, (SELECT max(b.order_date) FROM o b
                     WHERE b.customer_id = o.customer_id AND b.order_date < o.order_date) AS previous_order_date
        FROM o)
SELECT *, CAST(order_date - previous_order_date AS INTEGER) AS days_since_previous FROM p
"""
)


def first_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's first dated order, with a fixed tie-break."""
    return customers.first_orders(load_model(spark, folder).order_set)


FIRST_ORDERS_SQL = with_feeds(
    """
, d AS (SELECT customer_id, order_date, order_id FROM cleaned_orders WHERE order_date IS NOT NULL),
  f AS (SELECT customer_id, min(order_date) AS first_order_date FROM d GROUP BY customer_id)
SELECT f.customer_id, f.first_order_date, min(d.order_id) AS first_order_id,
       count(DISTINCT d.order_id) AS orders_on_first_day
FROM f JOIN d ON d.customer_id = f.customer_id AND d.order_date = f.first_order_date
GROUP BY f.customer_id, f.first_order_date
"""
)


def signup_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Active customers per signup-month cohort and month offset."""
    model = load_model(spark, folder)
    return customers.cohort_retention(model.customer_set, model.order_set)


SIGNUP_COHORT_RETENTION_SQL = with_feeds(
    """
, c AS (SELECT DISTINCT customer_id, date_trunc('month', signup_date) AS cohort_month FROM cleaned_customers
        WHERE signup_date IS NOT NULL AND customer_id IS NOT NULL),
  s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month),
  a AS (SELECT c.cohort_month,
               CAST((year(o.order_date) * 12 + month(o.order_date))
                    - (year(c.cohort_month) * 12 + month(c.cohort_month)) AS INTEGER) AS months_since_signup,
               count(DISTINCT c.customer_id) AS active_customers
        FROM c JOIN cleaned_orders o ON o.customer_id = c.customer_id
        WHERE o.order_date IS NOT NULL GROUP BY ALL)
SELECT CAST(a.cohort_month AS DATE) AS cohort_month, a.months_since_signup, a.active_customers, s.cohort_size
FROM a JOIN s ON a.cohort_month = s.cohort_month
"""
)


def rfm_scores(spark: SparkSession, folder: str, reference_date: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Recency, frequency and monetary scores 1 to 5 per customer."""
    return customers.rfm_scores(load_model(spark, folder).order_set, reference_date)


RFM_SCORES_SQL = with_feeds(
    f"""
, c AS (SELECT customer_id, max(order_date) AS last_date, count(DISTINCT order_id) AS frequency,
               {sql_money_sum('total_amount * (1 - discount_pct / 100)')} AS monetary
        FROM (SELECT DISTINCT * FROM cleaned_orders) GROUP BY customer_id HAVING max(order_date) IS NOT NULL),
  r AS (SELECT customer_id, CAST(DATE '2025-01-01' - last_date AS INTEGER) AS recency_days, frequency, monetary,
               count(*) OVER () AS n FROM c)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency ASC) - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary ASC NULLS FIRST) - 1) / n) AS INTEGER) AS m_score
FROM r
"""
)


def return_lag_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Claims, mean lag after the order and early claims per normalised reason."""
    model = load_model(spark, folder)
    return baskets.return_lag_by_reason(model.return_set, model.order_set)


RETURN_LAG_BY_REASON_SQL = with_feeds(
    f"""
, r AS (SELECT DISTINCT * FROM cleaned_returns),
  od AS (SELECT DISTINCT order_id, order_date FROM cleaned_orders),
  p AS (SELECT r.*, {sql_label('r.reason')} AS reason_norm, r.return_date - od.order_date AS lag
        FROM r JOIN od ON r.order_id = od.order_id),
  per_claim AS (SELECT reason_norm, return_id, order_id, return_date, reason, refund_amount,
                       sum(lag) AS lag_sum, count(lag) AS lag_n, max(lag < 0) AS early
                FROM p GROUP BY ALL)
SELECT reason_norm, count(*) AS claims,
       CASE WHEN sum(lag_n) > 0 THEN sum(lag_sum) / sum(lag_n) END AS avg_lag_days,
       count(*) FILTER (WHERE early) AS early_claims
FROM per_claim GROUP BY reason_norm
"""
)


def product_co_purchase_pairs(spark: SparkSession, folder: str, min_orders: int = 25) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` orders."""
    return baskets.co_purchase_pairs(load_model(spark, folder).matched_items, min_orders)


PRODUCT_CO_PURCHASE_PAIRS_SQL = with_feeds(
    """
, b AS (SELECT DISTINCT order_id, product_id FROM matched_items WHERE product_id IS NOT NULL)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY ALL HAVING count(*) >= 25
"""
)


def top_products_by_category(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ten products with the highest line revenue per normalised category."""
    return baskets.top_products_by_category(load_model(spark, folder).matched_items, k)


TOP_PRODUCTS_BY_CATEGORY_SQL = with_feeds(
    f"""
, rev AS (SELECT {sql_label('category')} AS category_norm, product_id, {sql_money_sum('quantity * unit_price')} AS revenue
          FROM matched_items WHERE quantity IS NOT NULL AND unit_price IS NOT NULL GROUP BY ALL),
  ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY category_norm
                                               ORDER BY revenue DESC, product_id) AS INTEGER) AS position
             FROM rev)
SELECT * FROM ranked WHERE position <= 10
"""
)


def categorical_value_map(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw spelling of status, category, country and tier with its normalised value."""
    orders = read_feed(spark, folder, ORDERS)
    items = read_feed(spark, folder, ITEMS)
    people = read_feed(spark, folder, CUSTOMERS)
    return profiles.value_map(
        [
            ("order_feed.status", orders, "status"),
            ("order_item_feed.category", items, "category"),
            ("customer_feed.country", people, "country"),
            ("customer_feed.customer_tier", people, "customer_tier"),
        ]
    )


CATEGORICAL_VALUE_MAP_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}.{column}' AS source_column, {column} AS raw_value, {sql_label(column)} AS normalised_value, "
    f"count(*) AS rows FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}"
    for table, column in (
        ("order_feed", "status"),
        ("order_item_feed", "category"),
        ("customer_feed", "country"),
        ("customer_feed", "customer_tier"),
    )
)


def order_total_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Billed totals beside the value of the order's lines."""
    model = load_model(spark, folder)
    return baskets.order_reconciliation(model.order_set, model.matched_items)


ORDER_TOTAL_RECONCILIATION_SQL = with_feeds(
    """
, l AS (SELECT order_id, count(*) AS lines,
               count(*) FILTER (WHERE quantity IS NOT NULL AND unit_price IS NOT NULL) AS priced_lines,
               sum(CASE WHEN quantity IS NOT NULL AND unit_price IS NOT NULL THEN quantity * unit_price END)
                 AS line_total
        FROM matched_items GROUP BY order_id)
SELECT t.order_id, t.total_amount, l.lines, l.priced_lines, l.line_total, t.total_amount - l.line_total AS difference
FROM (SELECT DISTINCT order_id, total_amount FROM cleaned_orders) t JOIN l ON t.order_id = l.order_id
"""
)


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids grouped by shared normalised e-mail, transitively."""
    return customers.identity_groups(load_model(spark, folder).customer_set)


CUSTOMER_IDENTITY_GROUPS_SQL = with_feeds(
    """
, n AS (SELECT DISTINCT customer_id FROM cleaned_customers WHERE customer_id IS NOT NULL),
  l AS (SELECT DISTINCT customer_id, lower(trim(email)) AS e FROM cleaned_customers
        WHERE customer_id IS NOT NULL AND regexp_full_match(lower(trim(email)), '[^@]+@[^@]+')),
  e AS (SELECT a.customer_id AS src, b.customer_id AS dst FROM l a JOIN l b ON a.e = b.e),
  reach AS (SELECT * FROM (WITH RECURSIVE r(src, dst) AS (
              SELECT customer_id, customer_id FROM n
              UNION SELECT r.src, e.dst FROM r JOIN e ON r.dst = e.src)
            SELECT * FROM r)),
  g AS (SELECT src AS customer_id, min(dst) AS identity_id FROM reach GROUP BY src)
SELECT customer_id, identity_id, count(*) OVER (PARTITION BY identity_id) AS group_size FROM g
"""
)


def frequent_category_sets(spark: SparkSession, folder: str, min_support: float = 0.02) -> DataFrame:
    """Category sets bought together in at least ``min_support`` of the orders."""
    return baskets.frequent_category_sets(load_model(spark, folder).matched_item_rows, min_support)


FREQUENT_CATEGORY_SETS_SQL = with_feeds(
    f"""
, b AS (SELECT order_id, list_sort(list(DISTINCT c)) AS cats
        FROM (SELECT order_id, {sql_label('category')} AS c FROM matched_items) WHERE c IS NOT NULL
        GROUP BY order_id),
  nb AS (SELECT count(*) AS n FROM b),
  subsets AS (SELECT * FROM (WITH RECURSIVE s(order_id, cats, subset, i) AS (
                SELECT order_id, cats, CAST([] AS VARCHAR[]), 0 FROM b
                UNION ALL
                SELECT s.order_id, s.cats,
                       CASE WHEN t.take THEN list_append(s.subset, s.cats[s.i + 1]) ELSE s.subset END, s.i + 1
                FROM s, (VALUES (true), (false)) t(take) WHERE s.i < len(s.cats))
              SELECT order_id, subset FROM s WHERE i = len(cats) AND len(subset) > 0))
SELECT subset AS categories, count(*) AS orders, count(*) / (SELECT n FROM nb) AS support
FROM subsets GROUP BY subset HAVING count(*) >= 0.02 * (SELECT n FROM nb)
"""
)


def approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimate of distinct buying customers per order month."""
    return approx.approx_distinct_by_month(load_model(spark, folder).order_rows)


def approx_net_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order net amounts per country."""
    return approx.approx_quantiles(load_model(spark, folder).order_facts)


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products on at least one percent of order lines."""
    return approx.heavy_hitters(load_model(spark, folder).matched_items)


def stratified_order_sample(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A reproducible one-percent sample of orders, all rows of each drawn order."""
    return approx.bernoulli_orders(load_model(spark, folder).order_facts, fraction, seed)


def return_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Chance of a return claim for orders from July 2024 on, learned from earlier orders."""
    model = load_model(spark, folder)
    return learn.return_risk_scores(model.order_facts, model.matched_items, model.cleaned_returns)


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """One spend-and-frequency segment per customer."""
    return learn.customer_segments(load_model(spark, folder).net_orders)


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Unbought products recommended per customer from co-purchase behaviour."""
    model = load_model(spark, folder)
    return learn.product_recommendations(model.order_set, model.matched_items)


def monthly_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Net revenue forecast for the six months after the last order month."""
    return learn.monthly_revenue_forecast(load_model(spark, folder).net_orders)
