"""Audits and repairs of the stored fact table's declared key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import first_per_key, rows_with_keys
from orderlake.schema import FACT_COLUMNS


def fact_key_audit(fact: DataFrame, key: str = "order_id") -> DataFrame:
    """Order ids stored more than once: copies, distinct full rows (exact
    repeats versus conflicting copies), distinct loads and the first and last
    load times."""
    cols = [c for c in FACT_COLUMNS if c in fact.columns]
    # Repeated ids first, by a count combined map-side; only their rows go
    # through the distinct counts, instead of every row of the table.
    repeated = fact.groupBy(key).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
    rows = rows_with_keys(fact, repeated.select(key), key)
    agg = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.struct(*[F.col(c) for c in cols])).alias("variants"),
        F.count_distinct("processed_timestamp").alias("loads"),
        F.min("processed_timestamp").alias("first_loaded"),
        F.max("processed_timestamp").alias("last_loaded"),
    )
    return agg


def dedupe_loaded_fact(fact: DataFrame, key: str = "order_id") -> DataFrame:
    """One row per order id: the first load wins (least processed time),
    ties go to the least row by the other columns in table order, nulls
    last."""
    cols = [c for c in FACT_COLUMNS if c in fact.columns]
    order = ["processed_timestamp"] + [c for c in cols if c not in (key, "processed_timestamp")]
    return first_per_key(fact.select(*cols), [key], order)
