"""Reading the stored tables by name."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# What one task reads of a table whose rows it then sorts or groups in memory.
SPLIT_BYTES = 16 * 1024 * 1024

# Scans that one table is read by at most, so that plans stay short.
MOST_SCANS = 64


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables.

    Columns are read lazily, so projections and filters downstream reach the
    Parquet scan.
    """
    return spark.read.parquet(table_path(root, name))


def read_raw_lines(spark: SparkSession, root: str, name: str = "raw_sales_rows") -> DataFrame:
    """Raw order lines with the all-string raw schema, columns bound by name
    (a missing column reads as null, extra columns are ignored)."""
    from orderlake.schema import RAW_SCHEMA

    return spark.read.schema(RAW_SCHEMA).parquet(table_path(root, name))


def in_small_splits(table: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The same rows of a stored table, of which each task reads about ``split_bytes``.

    Spark divides a scan by the number of cores, so a task's rows, and the memory
    to sort or group them, grow with the table up to
    ``spark.sql.files.maxPartitionBytes``. Here a table of many files is read by
    several scans, each of a share of the files. No rows are shuffled for it, and
    a file is in one scan only. A table of one file is returned as it is.
    """
    spark = table.sparkSession
    files = table.inputFiles()
    if len(files) < 2:
        return table
    stored = int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    # Spark counts each file as that much larger when it fills a split.
    opening = spark._jsparkSession.sessionState().conf().filesOpenCostInBytes()
    total = stored + len(files) * opening
    scans = min(MOST_SCANS, len(files), math.ceil(total / split_bytes / spark.sparkContext.defaultParallelism))
    if scans < 2:
        return table
    share = F.pmod(F.xxhash64("_metadata.file_path"), F.lit(scans))
    return reduce(DataFrame.unionAll, [table.where(share == i) for i in range(scans)])
