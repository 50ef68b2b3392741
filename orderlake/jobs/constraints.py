"""Constraint jobs: the processed batch checked against the fact table's
types, widths, NOT NULL and CHECK constraints and its declared key."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from orderlake.jobs import columns, logical_run_time
from orderlake.jobs.cleaning import PROCESSED_CTE
from orderlake.operators import cleaning, constraints as ops
from orderlake.schema import TEXT_WIDTHS
from orderlake.sources.tables import in_small_splits, read_table


def _processed(spark: SparkSession, tables: str, at: _dt.datetime | None = None) -> DataFrame:
    raw = in_small_splits(read_table(spark, tables, "raw_sales_rows"))
    return cleaning.transform_sales(raw, at or logical_run_time())


def conform_to_fact(spark: SparkSession, tables: str) -> DataFrame:
    """Processed rows cast to the fact table's decimals, with fit errors."""
    out = ops.conform_to_fact(_processed(spark, tables))
    return columns(out, ["order_id", "unit_price", "sales_amount", "revenue", "fit_errors"])


def _width_check(c: str) -> str:
    return f"CASE WHEN strlen({c}) > {TEXT_WIDTHS[c]} THEN '{c}' END"


def _cast_check(c: str) -> str:
    return f"CASE WHEN {c} IS NOT NULL AND {c}_d IS NULL THEN '{c}' END"


# The processed batch with decimal casts, fit errors, missing required
# columns and CHECK failures, as ``checked``.
CHECKED_CTE = (
    PROCESSED_CTE
    + """,
conf AS (
  SELECT *, TRY_CAST(unit_price AS DECIMAL(10,2)) AS unit_price_d,
         TRY_CAST(sales_amount AS DECIMAL(12,2)) AS sales_amount_d,
         TRY_CAST(revenue AS DECIMAL(12,2)) AS revenue_d
  FROM processed
),
checked AS (
  SELECT *,
    list_filter(["""
    + ", ".join(
        [_width_check(c) for c in ["order_id", "customer_id", "product_id", "product_name", "category"]]
        + [_cast_check(c) for c in ["unit_price", "sales_amount", "revenue"]]
        + [_width_check("region")]
    )
    + """], lambda x: x IS NOT NULL) AS fit_errors,
    list_filter(["""
    + ", ".join(
        f"CASE WHEN {c} IS NULL THEN '{c}' END"
        for c in ["order_id", "customer_id", "product_id", "order_date", "quantity"]
    )
    + """], lambda x: x IS NOT NULL) AS missing,
    list_filter([CASE WHEN quantity <= 0 THEN 'positive_quantity' END,
                 CASE WHEN sales_amount_d <= 0 THEN 'positive_amount' END], lambda x: x IS NOT NULL) AS checks
  FROM conf
),
judged AS (
  SELECT *, missing || checks || fit_errors AS violations FROM checked
)
"""
)

CONFORMED_BATCH_SQL = (
    "WITH "
    + CHECKED_CTE
    + """
SELECT order_id, unit_price_d AS unit_price, sales_amount_d AS sales_amount, revenue_d AS revenue, fit_errors
FROM checked
"""
)


def not_null_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Processed rows missing a required value."""
    return columns(ops.not_null_violations(_processed(spark, tables)), ["order_id", "missing"])


NOT_NULL_VIOLATIONS_SQL = "WITH " + CHECKED_CTE + " SELECT order_id, missing FROM checked WHERE len(missing) > 0"


def check_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Processed rows breaking the positive quantity or amount checks."""
    out = ops.check_violations(ops.conform_to_fact(_processed(spark, tables)))
    return columns(out, ["order_id", "violations"])


CHECK_VIOLATIONS_SQL = (
    "WITH " + CHECKED_CTE + " SELECT order_id, checks AS violations FROM checked WHERE len(checks) > 0"
)


def constraint_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Every processed row, accepted or with its violations."""
    return columns(ops.constraint_rejects(_processed(spark, tables)), ["order_id", "accepted", "violations"])


CONSTRAINT_REJECTS_SQL = (
    "WITH " + CHECKED_CTE + " SELECT order_id, len(violations) = 0 AS accepted, violations FROM judged"
)


def reject_reason_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected rows per violation name."""
    return columns(ops.reject_reason_summary(ops.constraint_rejects(_processed(spark, tables))), ["violation", "rows"])


REJECT_REASON_SUMMARY_SQL = (
    "WITH "
    + CHECKED_CTE
    + """
SELECT violation, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT unnest(violations) AS violation FROM judged WHERE len(violations) > 0)
GROUP BY violation
"""
)


def enforce_primary_key(spark: SparkSession, tables: str) -> DataFrame:
    """Processed rows whose order id is not yet in the fact table."""
    out = ops.enforce_primary_key(_processed(spark, tables), read_table(spark, tables, "order_fact"))
    return columns(out, ["order_id", "customer_id", "order_date", "sales_amount", "source_file"])


NEW_ORDER_IDS_SQL = (
    "WITH "
    + PROCESSED_CTE
    + """
SELECT order_id, customer_id, order_date, sales_amount, source_file FROM processed
WHERE order_id NOT IN (SELECT order_id FROM order_fact WHERE order_id IS NOT NULL)
"""
)



def reject_rate_by_file(spark: SparkSession, tables: str) -> DataFrame:
    """Surviving and rejected lines per source file of one batch."""
    judged = ops.constraint_rejects(_processed(spark, tables))
    return columns(ops.reject_rate_by_file(judged), ["source_file", "survivors", "rejected", "reject_share"])


REJECT_RATE_BY_FILE_SQL = (
    "WITH "
    + CHECKED_CTE
    + """
SELECT source_file, CAST(count(*) AS BIGINT) AS survivors,
       CAST(count(*) FILTER (WHERE len(violations) > 0) AS BIGINT) AS rejected,
       count(*) FILTER (WHERE len(violations) > 0) / count(*) AS reject_share
FROM judged GROUP BY source_file
"""
)
