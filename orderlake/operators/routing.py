"""Routing files on their stored verdicts, sizing runs and building run
records and volume metrics.

These work on per-file and per-notification tables, which grow with the
number of files rather than with the number of order lines.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import greatest_row, size_mb
from orderlake.schema import MAIN_JOB, QUALITY_JOB

UNKNOWN = "UNKNOWN"

# Capacity tiers: (units, size limit in MB, row limit). A run gets the first
# tier where its size or its row count is below the limit; beyond the last
# tier it gets MAX_CAPACITY_UNITS.
CAPACITY_TIERS = [(2, 10, 10000), (5, 100, 100000), (10, 500, 1000000)]
MAX_CAPACITY_UNITS = 20


def latest_quality_reports(reports: DataFrame) -> DataFrame:
    """The newest stored report per file.

    ``processed_at`` is compared as a time (a missing fraction is zero
    microseconds), ties go to the greatest ``report_key``. Carries the status
    as stored, ``total_rows`` from the statistics (null without them) and the
    issues.
    """
    rows = reports.select(
        "file_name",
        "report_key",
        "processed_at",
        F.col("processed_at").try_cast("timestamp").alias("_at"),
        "validation_status",
        F.col("stats.total_rows").alias("total_rows"),
        "issues",
    )
    payload = ["processed_at", "validation_status", "total_rows", "issues"]
    agg = rows.groupBy("file_name").agg(greatest_row(["_at", "report_key"], payload).alias("_r"))
    return agg.select("file_name", *[F.col(f"_r.{p}").alias(p) for p in payload])


def attach_validation(files: DataFrame, latest: DataFrame, key: str = "object_key") -> DataFrame:
    """Each file with its latest verdict and row count; ``UNKNOWN`` and 0 when
    it has no report (or a null status or null statistics)."""
    rep = latest.select(
        F.col("file_name").alias(key),
        F.col("validation_status").alias("_status"),
        F.col("total_rows").alias("_rows"),
    )
    joined = files.join(rep, key, "left")
    return joined.withColumns(
        {
            "validation_status": F.coalesce(F.col("_status"), F.lit(UNKNOWN)),
            "total_rows": F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint"),
        }
    ).drop("_status", "_rows")


def job_for_status(status: str = "validation_status", main_job: str = MAIN_JOB, quality_job: str = QUALITY_JOB):
    """The main load for ``PASSED`` or ``UNKNOWN`` (exactly), else the quality
    job."""
    return F.when(F.col(status).isin("PASSED", UNKNOWN), F.lit(main_job)).otherwise(F.lit(quality_job))


def route_files(attached: DataFrame, main_job: str = MAIN_JOB, quality_job: str = QUALITY_JOB) -> DataFrame:
    """Add the job each file goes to."""
    return attached.withColumn("job_name", job_for_status("validation_status", main_job, quality_job))


def capacity_units_column(size_mb_col: str = "size_mb", rows_col: str = "total_rows"):
    """Capacity units for a run from its size in MB and its row count."""
    s, r = F.col(size_mb_col), F.col(rows_col)
    out = None
    for units, mb, rows in CAPACITY_TIERS:
        cond = (s < mb) | (r < rows)
        out = F.when(cond, F.lit(units)) if out is None else out.when(cond, F.lit(units))
    return out.otherwise(F.lit(MAX_CAPACITY_UNITS)).cast("int")


def capacity_units(sizes: DataFrame, attached: DataFrame, key: str = "object_key") -> DataFrame:
    """Per file: its latest size in MB, row count and capacity units."""
    joined = sizes.join(attached.select(key, "total_rows"), key, "left")
    joined = joined.withColumn("total_rows", F.coalesce(F.col("total_rows"), F.lit(0)).cast("bigint"))
    out = joined.select(key, size_mb("size_bytes").alias("size_mb"), "total_rows")
    return out.withColumn("capacity_units", capacity_units_column())


def run_label(at: _dt.datetime, batch_id: str | int) -> str:
    """Run label: the trigger time as ``yyyyMMdd_HHmmss`` and the batch id,
    so concurrent runs in one second get distinct labels."""
    return f"{at.strftime('%Y%m%d_%H%M%S')}_{batch_id}"


def run_records(
    routed: DataFrame, capacity: DataFrame, at: _dt.datetime, batch_id: str | int, key: str = "object_key"
) -> DataFrame:
    """One run record per routed file: job, run label, file, size, rows,
    trigger time and status."""
    joined = routed.join(capacity.select(key, "size_mb", "capacity_units"), key, "left")
    return joined.select(
        "job_name",
        F.lit(run_label(at, batch_id)).alias("run_label"),
        F.col(key).alias("input_file"),
        F.col("size_mb").alias("file_size_mb"),
        "total_rows",
        F.lit(at).cast("timestamp").alias("triggered_at"),
        "validation_status",
        "capacity_units",
    )


def volume_metrics(records: DataFrame) -> DataFrame:
    """Two metric points per run record: ``FileSizeProcessed`` (unit
    ``None``) and ``RowsProcessed`` (unit ``Count``), by job and file."""
    wide = records.select(
        "job_name",
        "input_file",
        F.col("file_size_mb").cast("double").alias("FileSizeProcessed"),
        F.col("total_rows").cast("double").alias("RowsProcessed"),
    )
    long = wide.unpivot(["job_name", "input_file"], ["FileSizeProcessed", "RowsProcessed"], "metric_name", "value")
    unit = F.when(F.col("metric_name") == "FileSizeProcessed", F.lit("None")).otherwise(F.lit("Count"))
    return long.withColumn("unit", unit)


def quality_status_trend(latest: DataFrame) -> DataFrame:
    """Per month of processing and status, files and their rows; a null status
    counts as ``UNKNOWN``, other text is kept."""
    return latest.groupBy(
        F.substring("processed_at", 1, 7).alias("month"),
        F.coalesce(F.col("validation_status"), F.lit(UNKNOWN)).alias("status"),
    ).agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum(F.coalesce(F.col("total_rows"), F.lit(0))), F.lit(0)).cast("bigint").alias("rows"),
    )


def route_notifications(
    arrivals: DataFrame, latest: DataFrame, main_job: str = MAIN_JOB, quality_job: str = QUALITY_JOB
) -> DataFrame:
    """Per admitted notification: its file, stored verdict, job, size and
    capacity. Repeated notifications give repeated rows.

    ``arrivals`` must already be admitted and carry ``decoded_key``.
    """
    files = arrivals.select("event_id", F.col("decoded_key").alias("object_key"), "size_bytes")
    attached = attach_validation(files, latest)
    routed = route_files(attached, main_job, quality_job).withColumn("file_size_mb", size_mb("size_bytes"))
    return routed.select(
        "event_id",
        F.col("object_key").alias("input_file"),
        "validation_status",
        "total_rows",
        "job_name",
        "file_size_mb",
        capacity_units_column("file_size_mb", "total_rows").alias("capacity_units"),
    )
