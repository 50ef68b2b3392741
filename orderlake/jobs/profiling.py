"""Per-file quality profile jobs over ``raw_sales_rows``."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from orderlake.jobs import columns, logical_run_time
from orderlake.operators import profiling as ops
from orderlake.schema import NULL_TOKENS, RAW_COLUMNS, RAW_WITH_SOURCE, VALIDATOR_NAME
from orderlake.sources.tables import in_small_splits, read_table


def _raw(spark: SparkSession, tables: str) -> DataFrame:
    return in_small_splits(read_table(spark, tables, "raw_sales_rows"))


def _sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


# SQL: a column with the profiler's missing-value spellings read as null.
TOKEN_NULL_EXPR = "CASE WHEN {c} IN (" + _sql_list(NULL_TOKENS) + ") THEN NULL ELSE {c} END"


def profile_null_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Raw lines as the profiler reads them."""
    return columns(ops.profile_null_tokens(_raw(spark, tables)), RAW_WITH_SOURCE)


PROFILED_LINES_SQL = (
    "SELECT "
    + ", ".join(TOKEN_NULL_EXPR.format(c=c) + f" AS {c}" for c in RAW_COLUMNS)
    + ", source_file FROM raw_sales_rows"
)

# Raw lines with the profiler's null reading, as a CTE named ``tok``.
PROFILED_LINES_CTE = "tok AS (" + PROFILED_LINES_SQL + ")"


def file_row_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Lines per source file."""
    return columns(ops.profile_files(_raw(spark, tables)), ["source_file", "total_rows"])


FILE_ROW_COUNTS_SQL = """
SELECT source_file, CAST(count(*) AS BIGINT) AS total_rows FROM raw_sales_rows GROUP BY source_file
"""


def file_null_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Null values per column per file, null spellings counted as null."""
    prof = ops.profile_files(_raw(spark, tables))
    return columns(ops.null_counts_long(prof), ["source_file", "column_name", "null_count"])


FILE_NULL_COUNTS_SQL = (
    "WITH "
    + PROFILED_LINES_CTE
    + " "
    + " UNION ALL ".join(
        f"SELECT source_file, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count"
        f" FROM tok GROUP BY source_file"
        for c in RAW_COLUMNS
    )
)

# Per-file duplicate and invalid-amount counts and date range, as ``prof``.
FILE_PROFILE_CTE = (
    PROFILED_LINES_CTE
    + """,
prof AS (
  SELECT source_file, count(*) AS total_rows,
         count(*) - count(DISTINCT order_id) - max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) AS duplicate_orders,
         count(*) FILTER (WHERE TRY_CAST(sales_amount AS DOUBLE) <= 0) AS invalid_amounts,
         min(order_date) AS date_min, max(order_date) AS date_max
  FROM tok GROUP BY source_file
)"""
)


def file_duplicate_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Lines per file that repeat an order id already seen in the file."""
    return columns(ops.profile_files(_raw(spark, tables)), ["source_file", "duplicate_orders"])


FILE_DUPLICATE_COUNTS_SQL = (
    "WITH " + FILE_PROFILE_CTE + " SELECT source_file, CAST(duplicate_orders AS BIGINT) AS duplicate_orders FROM prof"
)


def file_invalid_amounts(spark: SparkSession, tables: str) -> DataFrame:
    """Amounts per file that are numbers not greater than zero."""
    return columns(ops.profile_files(_raw(spark, tables)), ["source_file", "invalid_amounts"])


FILE_INVALID_AMOUNTS_SQL = (
    "WITH " + FILE_PROFILE_CTE + " SELECT source_file, CAST(invalid_amounts AS BIGINT) AS invalid_amounts FROM prof"
)


def file_date_ranges(spark: SparkSession, tables: str) -> DataFrame:
    """Least and greatest order date text per file."""
    return columns(ops.profile_files(_raw(spark, tables)), ["source_file", "date_min", "date_max"])


FILE_DATE_RANGES_SQL = "WITH " + FILE_PROFILE_CTE + " SELECT source_file, date_min, date_max FROM prof"


def quality_issues(spark: SparkSession, tables: str) -> DataFrame:
    """Issue messages per file."""
    return columns(ops.quality_issues(ops.profile_files(_raw(spark, tables))), ["source_file", "issues"])


# SQL: the issue list from duplicate and invalid-amount counts.
ISSUES_EXPR = (
    "list_filter([CASE WHEN duplicate_orders > 0 THEN 'Found ' || duplicate_orders || ' duplicate orders' END,"
    " CASE WHEN invalid_amounts > 0 THEN 'Found ' || invalid_amounts || ' invalid amounts' END], lambda x: x IS NOT NULL)"
)

FILE_ISSUES_SQL = "WITH " + FILE_PROFILE_CTE + f" SELECT source_file, {ISSUES_EXPR} AS issues FROM prof"


def quality_report(
    spark: SparkSession, tables: str, processed_by: str = VALIDATOR_NAME, at: _dt.datetime | None = None
) -> DataFrame:
    """The full quality report per file, at the logical run time."""
    prof = ops.profile_files(_raw(spark, tables))
    return ops.quality_report(prof, processed_by=processed_by, at=at or logical_run_time())


QUALITY_REPORT_SQL = (
    "WITH "
    + FILE_PROFILE_CTE
    + ", nulls AS (SELECT source_file, ["
    + ", ".join(
        f"{{'column_name': '{c}', 'null_count': CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT)}}"
        for c in RAW_COLUMNS
    )
    + "] AS null_values FROM tok GROUP BY source_file)"
    + f"""
SELECT p.source_file AS file_name, '{VALIDATOR_NAME}' AS processed_by,
       strftime(current_date, '%Y-%m-%dT%H:%M:%S') AS processed_at,
       CASE WHEN len({ISSUES_EXPR}) = 0 THEN 'PASSED' ELSE 'WARNING' END AS validation_status,
       {ISSUES_EXPR} AS issues, CAST(total_rows AS BIGINT) AS total_rows, n.null_values,
       CAST(duplicate_orders AS BIGINT) AS duplicate_orders, CAST(invalid_amounts AS BIGINT) AS invalid_amounts,
       date_min, date_max
FROM prof p JOIN nulls n ON p.source_file = n.source_file
"""
)

