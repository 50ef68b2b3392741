"""Column lists, declared widths and the fact table's schema.

Raw sales files carry ten columns whose names come from each file's header.
Every value is text until the cleaning step types it. The fact table holds
fifteen typed columns; its text columns have declared maximum widths in
UTF-8 bytes.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The ten columns of a raw sales file, in the order of the canonical header.
RAW_COLUMNS = [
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
]

# Raw columns plus the object key each line came from.
RAW_WITH_SOURCE = RAW_COLUMNS + ["source_file"]

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_WITH_SOURCE])

# Fact table columns in table order, with their declared types.
FACT_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType(), True),
        T.StructField("customer_id", T.StringType(), True),
        T.StructField("product_id", T.StringType(), True),
        T.StructField("product_name", T.StringType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("order_date", T.DateType(), True),
        T.StructField("quantity", T.IntegerType(), True),
        T.StructField("unit_price", T.DecimalType(10, 2), True),
        T.StructField("sales_amount", T.DecimalType(12, 2), True),
        T.StructField("revenue", T.DecimalType(12, 2), True),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("month", T.IntegerType(), True),
        T.StructField("quarter", T.IntegerType(), True),
        T.StructField("region", T.StringType(), True),
        T.StructField("processed_timestamp", T.TimestampType(), True),
    ]
)

FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

# Maximum widths of the fact table's text columns, in UTF-8 bytes.
TEXT_WIDTHS = {
    "order_id": 50,
    "customer_id": 50,
    "product_id": 50,
    "product_name": 255,
    "category": 100,
    "region": 50,
}

# Columns the fact table declares NOT NULL, in table order.
REQUIRED_COLUMNS = ["order_id", "customer_id", "product_id", "order_date", "quantity"]

# Text spellings that the file profiler reads as a missing value (the
# default missing-value markers of the pandas CSV reader).
NULL_TOKENS = [
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
]

# Object-key suffixes the ingest accepts, compared case-sensitively.
ACCEPTED_SUFFIXES = [".csv", ".json", ".parquet"]

# Prefix of the landing zone that triggers processing.
RAW_PREFIX = "raw/"

# Job names for the main load and the quality job.
MAIN_JOB = "sales-etl"
QUALITY_JOB = "sales-quality-check"

# Producer name written into every quality report.
VALIDATOR_NAME = "file_validator"

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("report_key", T.StringType(), True),
        T.StructField("processed_by", T.StringType(), True),
        T.StructField("processed_at", T.StringType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("validation_status", T.StringType(), True),
        T.StructField("issues", T.ArrayType(T.StringType()), True),
        T.StructField(
            "stats",
            T.StructType(
                [
                    T.StructField("total_rows", T.LongType(), True),
                    T.StructField(
                        "null_values",
                        T.ArrayType(
                            T.StructType(
                                [
                                    T.StructField("column_name", T.StringType(), True),
                                    T.StructField("null_count", T.LongType(), True),
                                ]
                            )
                        ),
                        True,
                    ),
                    T.StructField("duplicate_orders", T.LongType(), True),
                    T.StructField("invalid_amounts", T.LongType(), True),
                    T.StructField(
                        "date_range",
                        T.StructType(
                            [
                                T.StructField("min", T.StringType(), True),
                                T.StructField("max", T.StringType(), True),
                            ]
                        ),
                        True,
                    ),
                ]
            ),
            True,
        ),
    ]
)

ARRIVAL_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType(), True),
        T.StructField("bucket", T.StringType(), True),
        T.StructField("object_key", T.StringType(), True),
        T.StructField("size_bytes", T.LongType(), True),
        T.StructField("event_time", T.TimestampType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("event_name", T.StringType(), True),
    ]
)
