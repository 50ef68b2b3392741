"""Enrichment of stored fact rows: calendar parts and line revenue,
recomputed from the stored date, amount and quantity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.jobs import columns
from orderlake.operators import cleaning as ops
from orderlake.sources.tables import read_table


def add_calendar_parts(spark: SparkSession, tables: str) -> DataFrame:
    """Year, month and quarter recomputed from each fact row's order date."""
    out = ops.add_calendar_parts(read_table(spark, tables, "order_fact"))
    return columns(out, ["order_id", "order_date", "year", "month", "quarter"])


CALENDAR_PARTS_SQL = """
SELECT order_id, order_date, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       CAST(quarter(order_date) AS INTEGER) AS quarter
FROM order_fact
"""


def add_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """Exact line revenue (amount times quantity, ``decimal(23,2)``) per fact
    row; the amount already includes the quantity."""
    out = ops.add_revenue(read_table(spark, tables, "order_fact"))
    return columns(out, ["order_id", "quantity", "sales_amount", "revenue"])


LINE_REVENUE_SQL = """
SELECT order_id, quantity, sales_amount, CAST(sales_amount * quantity AS DECIMAL(23,2)) AS revenue FROM order_fact
"""
