"""Learned customer segments over ``order_fact``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import segments as ops
from orderlake.sources.tables import read_table


def customer_value_clusters(spark: SparkSession, tables: str, k: int = 4) -> DataFrame:
    """Customers grouped into ``k`` clusters by recency, frequency and money,
    numbered from the lowest mean money."""
    return ops.customer_value_clusters(read_table(spark, tables, "order_fact"), k=k)
