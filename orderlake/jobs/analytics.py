"""Reports over the fact table (``order_fact``)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.jobs import columns
from orderlake.operators import analytics as ops
from orderlake.sources.tables import read_table


def _fact(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "order_fact")


# Average order value: exact decimal sum over the non-null count, as a double.
AVG_EXPR = "CAST(sum(sales_amount) AS DOUBLE) / count(sales_amount)"


def top_products(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """The ten products (name and category) with the highest revenue."""
    out = ops.top_products(_fact(spark, tables), n)
    return columns(out, ["product_name", "category", "order_count", "total_revenue", "avg_order_value"])


TOP_PRODUCTS_SQL = f"""
SELECT product_name, category, CAST(count(order_id) AS BIGINT) AS order_count,
       CAST(sum(revenue) AS DECIMAL(22,2)) AS total_revenue, {AVG_EXPR} AS avg_order_value
FROM order_fact GROUP BY product_name, category
ORDER BY total_revenue DESC NULLS LAST, product_name ASC NULLS LAST, category ASC NULLS LAST
LIMIT 10
"""


def monthly_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Revenue, distinct customers and orders per month, newest first."""
    out = ops.monthly_trend(_fact(spark, tables))
    return columns(out, ["year", "month", "monthly_revenue", "unique_customers", "total_orders"])


MONTHLY_TREND_SQL = """
SELECT year, month, CAST(sum(revenue) AS DECIMAL(22,2)) AS monthly_revenue,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers,
       CAST(count(order_id) AS BIGINT) AS total_orders
FROM order_fact GROUP BY year, month
ORDER BY year DESC NULLS LAST, month DESC NULLS LAST
"""


def customer_rfm(
    spark: SparkSession, tables: str, as_of: _dt.date | None = None, high: float = 1000, medium: float = 500
) -> DataFrame:
    """Recency, frequency, money and segment per customer, as of today."""
    out = ops.customer_rfm(_fact(spark, tables), as_of, high, medium)
    return columns(out, ["customer_id", "recency_days", "frequency", "monetary_value", "customer_segment"])


CUSTOMER_RFM_SQL = """
WITH g AS (
  SELECT customer_id, max(order_date) AS last_order, count(order_id) AS frequency,
         CAST(sum(revenue) AS DECIMAL(22,2)) AS monetary_value
  FROM order_fact GROUP BY customer_id
)
SELECT customer_id, CAST(date_diff('day', last_order, current_date) AS INTEGER) AS recency_days,
       CAST(frequency AS BIGINT) AS frequency, monetary_value,
       CASE WHEN monetary_value > 1000 THEN 'High Value'
            WHEN monetary_value > 500 THEN 'Medium Value'
            ELSE 'Low Value' END AS customer_segment
FROM g ORDER BY monetary_value DESC NULLS LAST, customer_id ASC NULLS LAST
"""


def regional_performance(spark: SparkSession, tables: str) -> DataFrame:
    """Orders, revenue, average order value and customers per region."""
    out = ops.regional_performance(_fact(spark, tables))
    return columns(out, ["region", "total_orders", "total_revenue", "avg_order_value", "unique_customers"])


REGIONAL_PERFORMANCE_SQL = f"""
SELECT region, CAST(count(order_id) AS BIGINT) AS total_orders,
       CAST(sum(revenue) AS DECIMAL(22,2)) AS total_revenue, {AVG_EXPR} AS avg_order_value,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers
FROM order_fact GROUP BY region
ORDER BY total_revenue DESC NULLS LAST, region ASC NULLS LAST
"""


def monthly_category_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """Revenue, distinct orders and customers and average value per month
    and category."""
    out = ops.monthly_category_revenue(_fact(spark, tables))
    return columns(
        out, ["year", "month", "category", "total_revenue", "order_count", "unique_customers", "avg_order_value"]
    )


MONTHLY_CATEGORY_REVENUE_SQL = f"""
SELECT year, month, category, CAST(sum(revenue) AS DECIMAL(22,2)) AS total_revenue,
       CAST(count(DISTINCT order_id) AS BIGINT) AS order_count,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers, {AVG_EXPR} AS avg_order_value
FROM order_fact GROUP BY year, month, category
"""


def customer_analytics(spark: SparkSession, tables: str, as_of: _dt.date | None = None) -> DataFrame:
    """Orders, lifetime value, average value and recency per customer."""
    out = ops.customer_analytics(_fact(spark, tables), as_of)
    return columns(
        out,
        ["customer_id", "total_orders", "lifetime_value", "avg_order_value", "last_order_date", "days_since_last_order"],
    )


CUSTOMER_ANALYTICS_SQL = f"""
SELECT customer_id, CAST(count(order_id) AS BIGINT) AS total_orders,
       CAST(sum(revenue) AS DECIMAL(22,2)) AS lifetime_value, {AVG_EXPR} AS avg_order_value,
       max(order_date) AS last_order_date,
       CAST(date_diff('day', max(order_date), current_date) AS INTEGER) AS days_since_last_order
FROM order_fact GROUP BY customer_id
"""


def customer_cohorts(spark: SparkSession, tables: str) -> DataFrame:
    """Retention and revenue per month since their first order, for the customers that began in each month."""
    out = ops.customer_cohorts(_fact(spark, tables)).withColumn("revenue", F.col("revenue").cast("decimal(22,2)"))
    return columns(out, ["cohort_month", "months_since", "cohort_size", "active_customers", "retention", "revenue"])


CUSTOMER_COHORTS_SQL = """
WITH f AS (SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS m, revenue FROM order_fact
           WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_id, min(m) AS cohort_month FROM f GROUP BY customer_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INTEGER) AS months_since,
       CAST(any_value(cohort_size) AS BIGINT) AS cohort_size,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS active_customers,
       count(DISTINCT customer_id) / any_value(cohort_size) AS retention,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(22,2)) AS revenue
FROM f JOIN c USING (customer_id) JOIN s USING (cohort_month)
GROUP BY cohort_month, m
"""


def analytics_cross_check(spark: SparkSession, tables: str) -> DataFrame:
    """Totals of each report against the fact table's own totals."""
    return columns(ops.analytics_cross_check(_fact(spark, tables)), ["report", "total_revenue", "order_rows", "matches"])


ANALYTICS_CROSS_CHECK_SQL = """
WITH t AS (
  SELECT CAST(sum(revenue) AS DECIMAL(28,2)) AS rev, count(order_id) AS ids, count(*) AS n FROM order_fact
),
r AS (
  SELECT 'monthly_trend' AS report, sum(rev) AS total_revenue, sum(cnt) AS order_rows, 'ids' AS basis
  FROM (SELECT sum(revenue) AS rev, count(order_id) AS cnt FROM order_fact GROUP BY year, month)
  UNION ALL
  SELECT 'regional_performance', sum(rev), sum(cnt), 'ids'
  FROM (SELECT sum(revenue) AS rev, count(order_id) AS cnt FROM order_fact GROUP BY region)
  UNION ALL
  SELECT 'monthly_category_revenue', sum(rev), sum(cnt), 'rows'
  FROM (SELECT sum(revenue) AS rev, count(*) AS cnt FROM order_fact GROUP BY year, month, category)
  UNION ALL
  SELECT 'customer_analytics', sum(rev), sum(cnt), 'ids'
  FROM (SELECT sum(revenue) AS rev, count(order_id) AS cnt FROM order_fact GROUP BY customer_id)
)
SELECT report, CAST(total_revenue AS DECIMAL(28,2)) AS total_revenue, CAST(order_rows AS BIGINT) AS order_rows,
       coalesce(CAST(total_revenue AS DECIMAL(28,2)) IS NOT DISTINCT FROM t.rev
                AND order_rows = CASE WHEN basis = 'rows' THEN t.n ELSE t.ids END, false) AS matches
FROM r, t
"""


def approx_monthly_unique_customers(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct customers per month (HyperLogLog++, 2% error)."""
    return columns(ops.approx_monthly_unique_customers(_fact(spark, tables)), ["year", "month", "approx_customers"])


def approx_regional_unique_customers(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct customers per region (HyperLogLog++, 2% error)."""
    return columns(ops.approx_regional_unique_customers(_fact(spark, tables)), ["region", "approx_customers"])


def approx_order_value_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median and 90th percentile of order value per category."""
    return columns(ops.approx_order_value_quantiles(_fact(spark, tables)), ["category", "p50", "p90"])
