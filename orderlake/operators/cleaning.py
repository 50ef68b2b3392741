"""Cleaning, deduplication and enrichment of raw order lines.

The order of the steps is part of their meaning: both filters run before
deduplication (so a valid copy of an order survives an invalid one), and the
typing runs after it.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import as_double, as_quantity, first_per_key, rows_with_keys, strict_date
from orderlake.schema import RAW_COLUMNS

# Columns of the processed batch, in output order.
PROCESSED_COLUMNS = [
    "order_id",
    "customer_id",
    "product_id",
    "product_name",
    "category",
    "order_date",
    "quantity",
    "unit_price",
    "sales_amount",
    "region",
    "source_file",
    "processed_timestamp",
    "year",
    "month",
    "quarter",
    "revenue",
]


def drop_null_order_ids(df: DataFrame, key: str = "order_id") -> DataFrame:
    """Drop lines with no order id. Blank or token-like ids are kept."""
    return df.filter(F.col(key).isNotNull())


def keep_positive_amounts(df: DataFrame, column: str = "sales_amount") -> DataFrame:
    """Keep lines whose amount, read as a double, is greater than zero.

    Null and unparseable amounts are dropped; NaN and Infinity count as
    greater than zero and are kept, to be rejected later by the load's type
    checks.
    """
    return df.filter(as_double(column) > 0)


def dedupe_orders(df: DataFrame, key: str | Sequence[str] = "order_id", order_by: Sequence[str] | None = None) -> DataFrame:
    """Keep one line per order id (or per value of several columns): the least by ``order_by``.

    By default lines are ordered by ``source_file`` and then by the raw
    columns in header order, each as text ascending with nulls last, so the
    survivor is the same under any partitioning. Each task keeps its best
    line per id before the shuffle, so an id repeated many times costs one
    row per task, not one task.
    """
    order = list(order_by) if order_by is not None else ["source_file"] + [c for c in RAW_COLUMNS if c in df.columns]
    return first_per_key(df, [key] if isinstance(key, str) else key, order)


def parse_order_dates(df: DataFrame, column: str = "order_date", target: str | None = None) -> DataFrame:
    """Parse strict ``yyyy-MM-dd`` text into a date; other text gives null.

    Rows are never dropped here.
    """
    return df.withColumn(target or column, strict_date(column))


def cast_measures(df: DataFrame, quantity: str = "quantity", amount: str = "sales_amount") -> DataFrame:
    """Type the measures: amount as a double, quantity truncated to an int."""
    return df.withColumns({amount: as_double(amount), quantity: as_quantity(quantity)})


def stamp_processed(df: DataFrame, at: _dt.datetime | None = None) -> DataFrame:
    """Add one processing time, captured once on the driver, to every row."""
    at = at or _dt.datetime.now(_dt.timezone.utc)
    return df.withColumn("processed_timestamp", F.lit(at).cast("timestamp"))


def add_calendar_parts(df: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Add ``year``, ``month`` and ``quarter`` of the order date (null with it)."""
    d = F.col(date_col)
    return df.withColumns({"year": F.year(d), "month": F.month(d), "quarter": F.quarter(d)})


def add_revenue(df: DataFrame, amount: str = "sales_amount", quantity: str = "quantity") -> DataFrame:
    """``revenue = amount * quantity``.

    The amount already includes the quantity, so quantity counts twice. Every
    revenue figure downstream is defined this way and must not be corrected.
    On decimal amounts the product is exact (``decimal(12,2) * int`` is
    ``decimal(23,2)``).
    """
    return df.withColumn("revenue", F.col(amount) * F.col(quantity))


def clean_orders(raw: DataFrame, key: str | Sequence[str] = "order_id") -> DataFrame:
    """Null ids dropped, then non-positive amounts, then one line per ``key``."""
    return dedupe_orders(keep_positive_amounts(drop_null_order_ids(raw)), key)


def transform_sales(raw: DataFrame, at: _dt.datetime | None = None, key: str | Sequence[str] = "order_id") -> DataFrame:
    """Raw lines to the processed batch: ten text columns in, typed out.

    Cleans and deduplicates, parses dates, types the measures, stamps the
    processing time and adds the calendar parts and revenue (as a double).
    Rows with bad dates or quantities stay; the load's constraint checks set
    them aside. With ``source_file`` and ``order_id`` as ``key``, each file is
    deduplicated by itself.
    """
    out = clean_orders(raw, key)
    out = parse_order_dates(out)
    out = cast_measures(out)
    out = stamp_processed(out, at)
    out = add_calendar_parts(out)
    out = add_revenue(out)
    return out.select(*PROCESSED_COLUMNS)


def stage_counts(raw: DataFrame) -> DataFrame:
    """One row of line counts before and after each cleaning step.

    Computed in a single aggregation over the raw lines.
    """
    has_id = F.col("order_id").isNotNull()
    valid = has_id & (as_double("sales_amount") > 0)
    agg = raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count("order_id").alias("after_null_ids"),
        F.count_if(valid).alias("after_amounts"),
        F.count_distinct(F.when(valid, F.col("order_id"))).alias("after_dedupe"),
    )
    return agg.select(
        "raw_rows",
        "after_null_ids",
        "after_amounts",
        "after_dedupe",
        (F.col("raw_rows") - F.col("after_null_ids")).alias("null_ids_dropped"),
        (F.col("after_null_ids") - F.col("after_amounts")).alias("amounts_dropped"),
        (F.col("after_amounts") - F.col("after_dedupe")).alias("duplicates_dropped"),
    )


def cross_file_duplicates(raw: DataFrame) -> DataFrame:
    """Order ids sent in two or more files, with how much the copies differ.

    ``variants`` counts distinct tuples of the ten raw columns, with nulls
    equal to each other; more than one variant means a correction rather than
    a replay.
    """
    rows = raw.filter(F.col("order_id").isNotNull())
    # Ids in two or more files have a least file unlike their greatest; that
    # min/max aggregate is combined map-side, and only the candidates' lines
    # go through the distinct counts.
    spread = rows.groupBy("order_id").agg(F.min("source_file").alias("_lo"), F.max("source_file").alias("_hi"))
    candidates = spread.filter(F.col("_lo") != F.col("_hi")).select("order_id")
    # A line's SHA-256 stands for its ten values, so that the join moves no texts.
    values = F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c) for c in RAW_COLUMNS])), 256))
    lines = rows_with_keys(rows.select("order_id", "source_file", values.alias("_values")), candidates, "order_id")
    return lines.groupBy("order_id").agg(
        F.count_distinct("source_file").alias("files"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("_values").alias("variants"),
        F.min("source_file").alias("first_file"),
        F.max("source_file").alias("last_file"),
    )


# Patterns that precede the file's yyyyMMdd date in an object's name.
FILE_DATE_PATTERN = r"(?:sales_|sales export |sales\+returns_)([0-9]{8})"


def file_date(source_file: str = "source_file"):
    """Date encoded in the last path segment of an object key, or null."""
    last = F.substring_index(F.col(source_file), "/", -1)
    digits = F.regexp_extract(last, FILE_DATE_PATTERN, 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def late_order_lines(raw: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per file month: lines with a valid order date, how many came more than
    ``late_after_days`` after their order, and the greatest lag."""
    rows = raw.select(file_date().alias("file_date"), strict_date("order_date").alias("order_date"))
    rows = rows.filter(F.col("file_date").isNotNull() & F.col("order_date").isNotNull())
    rows = rows.withColumn("lag_days", F.datediff("file_date", "order_date"))
    return rows.groupBy(F.date_format("file_date", "yyyy-MM").alias("file_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("lag_days") > late_after_days).alias("late_lines"),
        F.max("lag_days").alias("max_lag_days"),
    )
