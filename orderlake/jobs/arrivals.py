"""Jobs over object notifications (``file_arrivals``) and stored quality
reports (``quality_reports``): manifest, admission, verdicts and routing."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from orderlake.jobs import columns, logical_run_time
from orderlake.operators import arrivals as arr
from orderlake.operators import routing as rt
from orderlake.schema import MAIN_JOB, QUALITY_JOB
from orderlake.sources.tables import read_table


def _arrivals(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "file_arrivals")


def _reports(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "quality_reports")


# SQL: the decoded key ('+' to space, then %XX escapes) and its admission.
DECODED_KEY_EXPR = "url_decode(replace(object_key, '+', ' '))"
ADMITTED_EXPR = (
    "(starts_with({k}, 'raw/') AND (ends_with({k}, '.csv') OR ends_with({k}, '.json') OR ends_with({k}, '.parquet')))"
)
ADMITTED_ARRIVALS_CTE = f"""
decoded AS (SELECT *, {DECODED_KEY_EXPR} AS decoded_key FROM file_arrivals),
admitted AS (SELECT * FROM decoded WHERE {ADMITTED_EXPR.format(k="decoded_key")})
"""


def file_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """Every notification with decoded key, zone, suffix and size in MB."""
    return columns(
        arr.file_manifest(_arrivals(spark, tables)),
        ["event_id", "bucket", "object_key", "zone", "suffix", "size_bytes", "size_mb", "event_time"],
    )


FILE_MANIFEST_SQL = f"""
WITH d AS (SELECT *, {DECODED_KEY_EXPR} AS k FROM file_arrivals)
SELECT event_id, bucket, k AS object_key,
       CASE WHEN strpos(k, '/') > 0 THEN split_part(k, '/', 1) ELSE '' END AS zone,
       coalesce(regexp_extract(regexp_extract(k, '[^/]*$'), '(\\.[^.]*)$', 1), '') AS suffix,
       size_bytes, round_even(size_bytes / 1048576.0, 2)::DOUBLE AS size_mb, event_time
FROM d
"""


def admitted_files(spark: SparkSession, tables: str) -> DataFrame:
    """Notifications for objects the ingest accepts."""
    return columns(
        arr.admitted_files(_arrivals(spark, tables)),
        ["event_id", "bucket", "object_key", "size_bytes", "event_time", "received_at", "event_name"],
    )


ADMITTED_FILES_SQL = (
    "WITH "
    + ADMITTED_ARRIVALS_CTE
    + "SELECT event_id, bucket, object_key, size_bytes, event_time, received_at, event_name FROM admitted"
)


def admit_arrivals(spark: SparkSession, tables: str) -> DataFrame:
    """One row per admitted file with its latest size and overwrite flag."""
    return columns(
        arr.admit_arrivals(_arrivals(spark, tables)),
        ["bucket", "object_key", "format", "size_bytes", "event_time", "notifications", "overwritten"],
    )


ADMIT_ARRIVALS_SQL = (
    "WITH "
    + ADMITTED_ARRIVALS_CTE
    + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY bucket, decoded_key ORDER BY event_time DESC, event_id DESC) AS rn,
         count(*) OVER (PARTITION BY bucket, decoded_key) AS n
  FROM admitted
),
times AS (SELECT bucket, decoded_key, count(DISTINCT event_time) AS t FROM admitted GROUP BY 1, 2)
SELECT r.bucket, r.decoded_key AS object_key,
       CASE WHEN ends_with(r.decoded_key, '.csv') THEN 'csv' WHEN ends_with(r.decoded_key, '.json') THEN 'json'
            ELSE 'parquet' END AS format,
       r.size_bytes, r.event_time, CAST(r.n AS BIGINT) AS notifications, t.t > 1 AS overwritten
FROM ranked r JOIN times t ON r.bucket = t.bucket AND r.decoded_key = t.decoded_key
WHERE r.rn = 1
"""
)


def report_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Where each file's quality report is stored."""
    return columns(arr.report_keys(_arrivals(spark, tables)), ["object_key", "report_key", "same_as_input"])


REPORT_KEYS_SQL = f"""
WITH k AS (SELECT DISTINCT {DECODED_KEY_EXPR} AS object_key FROM file_arrivals)
SELECT object_key, replace(replace(object_key, 'raw/', 'metadata/'), '.csv', '_metadata.json') AS report_key,
       replace(replace(object_key, 'raw/', 'metadata/'), '.csv', '_metadata.json') = object_key AS same_as_input
FROM k
"""


def ingest_volume_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Notifications, distinct keys, admitted files and bytes, and late
    notifications per day."""
    return columns(
        arr.ingest_volume_by_day(_arrivals(spark, tables)),
        ["event_date", "notifications", "distinct_keys", "admitted", "admitted_bytes", "late"],
    )


INGEST_VOLUME_BY_DAY_SQL = f"""
WITH d AS (SELECT *, {DECODED_KEY_EXPR} AS k FROM file_arrivals),
a AS (SELECT *, {ADMITTED_EXPR.format(k="k")} AS ok FROM d)
SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, CAST(count(*) AS BIGINT) AS notifications,
       CAST(count(DISTINCT k) AS BIGINT) AS distinct_keys, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS admitted,
       CAST(coalesce(sum(size_bytes) FILTER (WHERE ok), 0) AS BIGINT) AS admitted_bytes,
       CAST(count(*) FILTER (WHERE received_at > event_time + INTERVAL 1 HOUR) AS BIGINT) AS late
FROM a GROUP BY 1
"""


def latest_quality_reports(spark: SparkSession, tables: str) -> DataFrame:
    """The newest stored report per file."""
    return columns(
        rt.latest_quality_reports(_reports(spark, tables)),
        ["file_name", "processed_at", "validation_status", "total_rows", "issues"],
    )


LATEST_REPORTS_CTE = """
latest AS (
  SELECT file_name, processed_at, validation_status, stats.total_rows AS total_rows, issues FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name
                                 ORDER BY TRY_CAST(processed_at AS TIMESTAMP) DESC NULLS LAST, report_key DESC) AS rn
    FROM quality_reports
  ) WHERE rn = 1
)
"""

LATEST_QUALITY_REPORTS_SQL = "WITH " + LATEST_REPORTS_CTE + " SELECT * FROM latest"


def quality_status_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Files and rows per month and verdict of the latest reports."""
    latest = rt.latest_quality_reports(_reports(spark, tables))
    return columns(rt.quality_status_trend(latest), ["month", "status", "files", "rows"])


QUALITY_STATUS_TREND_SQL = (
    "WITH "
    + LATEST_REPORTS_CTE
    + """
SELECT substr(processed_at, 1, 7) AS month, coalesce(validation_status, 'UNKNOWN') AS status,
       CAST(count(*) AS BIGINT) AS files, CAST(coalesce(sum(coalesce(total_rows, 0)), 0) AS BIGINT) AS rows
FROM latest GROUP BY 1, 2
"""
)


def _attached(spark: SparkSession, tables: str) -> DataFrame:
    files = arr.admitted_keys(_arrivals(spark, tables))
    return rt.attach_validation(files, rt.latest_quality_reports(_reports(spark, tables)))


def attach_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Each admitted file with its latest verdict and row count."""
    return columns(_attached(spark, tables), ["object_key", "validation_status", "total_rows"])


ATTACHED_CTE = (
    ADMITTED_ARRIVALS_CTE
    + ", "
    + LATEST_REPORTS_CTE
    + """,
files AS (SELECT DISTINCT decoded_key AS object_key FROM admitted),
attached AS (
  SELECT f.object_key, coalesce(l.validation_status, 'UNKNOWN') AS validation_status,
         CAST(coalesce(l.total_rows, 0) AS BIGINT) AS total_rows
  FROM files f LEFT JOIN latest l ON f.object_key = l.file_name
)
"""
)

ATTACH_VALIDATION_SQL = "WITH " + ATTACHED_CTE + " SELECT * FROM attached"


def route_files(spark: SparkSession, tables: str, main_job: str = MAIN_JOB, quality_job: str = QUALITY_JOB) -> DataFrame:
    """The job each admitted file goes to."""
    return columns(rt.route_files(_attached(spark, tables), main_job, quality_job), ["object_key", "validation_status", "job_name"])


# SQL: the job for a verdict.
JOB_EXPR = f"CASE WHEN validation_status IN ('PASSED', 'UNKNOWN') THEN '{MAIN_JOB}' ELSE '{QUALITY_JOB}' END"

ROUTE_FILES_SQL = "WITH " + ATTACHED_CTE + f" SELECT object_key, validation_status, {JOB_EXPR} AS job_name FROM attached"


def _capacity(spark: SparkSession, tables: str) -> DataFrame:
    return rt.capacity_units(arr.latest_admitted_size(_arrivals(spark, tables)), _attached(spark, tables))


def capacity_units(spark: SparkSession, tables: str) -> DataFrame:
    """Capacity units per admitted file from its size and rows."""
    return columns(_capacity(spark, tables), ["object_key", "size_mb", "total_rows", "capacity_units"])


# SQL: capacity units from size in MB and rows.
CAPACITY_EXPR = """CAST(CASE WHEN {s} < 10 OR {r} < 10000 THEN 2 WHEN {s} < 100 OR {r} < 100000 THEN 5
                 WHEN {s} < 500 OR {r} < 1000000 THEN 10 ELSE 20 END AS INTEGER)"""

CAPACITY_CTE = (
    ATTACHED_CTE
    + """,
sizes AS (
  SELECT object_key, round_even(size_bytes / 1048576.0, 2)::DOUBLE AS size_mb FROM (
    SELECT decoded_key AS object_key, size_bytes,
           row_number() OVER (PARTITION BY decoded_key ORDER BY event_time DESC, event_id DESC) AS rn
    FROM admitted
  ) WHERE rn = 1
),
capacity AS (
  SELECT s.object_key, s.size_mb, a.total_rows, a.validation_status, """
    + CAPACITY_EXPR.format(s="s.size_mb", r="a.total_rows")
    + """ AS capacity_units
  FROM sizes s JOIN attached a ON s.object_key = a.object_key
)
"""
)

CAPACITY_UNITS_SQL = "WITH " + CAPACITY_CTE + " SELECT object_key, size_mb, total_rows, capacity_units FROM capacity"


def run_records(
    spark: SparkSession,
    tables: str,
    at: _dt.datetime | None = None,
    batch_id: str | int = 0,
    main_job: str = MAIN_JOB,
    quality_job: str = QUALITY_JOB,
) -> DataFrame:
    """One run record per admitted file, at the logical run time."""
    routed = rt.route_files(_attached(spark, tables), main_job, quality_job)
    rec = rt.run_records(routed, _capacity(spark, tables), at or logical_run_time(), batch_id)
    return columns(
        rec, ["job_name", "run_label", "input_file", "file_size_mb", "total_rows", "triggered_at", "validation_status"]
    )


RUN_RECORDS_CTE = (
    CAPACITY_CTE
    + f""",
records AS (
  SELECT {JOB_EXPR} AS job_name, strftime(current_date, '%Y%m%d_%H%M%S') || '_0' AS run_label,
         object_key AS input_file, size_mb AS file_size_mb, total_rows,
         CAST(current_date AS TIMESTAMP) AS triggered_at, validation_status
  FROM capacity
)
"""
)

RUN_RECORDS_SQL = "WITH " + RUN_RECORDS_CTE + " SELECT * FROM records"


def volume_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Two metric points per run record."""
    rec = run_records(spark, tables)
    return columns(rt.volume_metrics(rec), ["job_name", "input_file", "metric_name", "value", "unit"])


VOLUME_METRICS_SQL = (
    "WITH "
    + RUN_RECORDS_CTE
    + """
SELECT job_name, input_file, 'FileSizeProcessed' AS metric_name, CAST(file_size_mb AS DOUBLE) AS value,
       'None' AS unit FROM records
UNION ALL
SELECT job_name, input_file, 'RowsProcessed', CAST(total_rows AS DOUBLE), 'Count' FROM records
"""
)


def route_and_record(
    spark: SparkSession, tables: str, main_job: str = MAIN_JOB, quality_job: str = QUALITY_JOB
) -> DataFrame:
    """Per admitted notification: verdict, job, size and capacity."""
    adm = arr.with_decoded_key(arr.admitted_files(_arrivals(spark, tables)))
    latest = rt.latest_quality_reports(_reports(spark, tables))
    return rt.route_notifications(adm, latest, main_job, quality_job)


ROUTED_NOTIFICATIONS_SQL = (
    "WITH "
    + ADMITTED_ARRIVALS_CTE
    + ", "
    + LATEST_REPORTS_CTE
    + """,
r AS (
  SELECT a.event_id, a.decoded_key AS input_file, coalesce(l.validation_status, 'UNKNOWN') AS validation_status,
         CAST(coalesce(l.total_rows, 0) AS BIGINT) AS total_rows,
         round_even(a.size_bytes / 1048576.0, 2)::DOUBLE AS file_size_mb
  FROM admitted a LEFT JOIN latest l ON a.decoded_key = l.file_name
)
SELECT event_id, input_file, validation_status, total_rows, """
    + JOB_EXPR
    + " AS job_name, file_size_mb, "
    + CAPACITY_EXPR.format(s="file_size_mb", r="total_rows")
    + " AS capacity_units FROM r"
)


def duplicate_notifications(spark: SparkSession, tables: str) -> DataFrame:
    """Notifications delivered more than once."""
    return columns(
        arr.duplicate_notifications(_arrivals(spark, tables)),
        ["bucket", "object_key", "size_bytes", "event_time", "received_at", "event_name", "copies", "first_event_id", "last_event_id"],
    )


DUPLICATE_NOTIFICATIONS_SQL = """
SELECT bucket, object_key, size_bytes, event_time, received_at, event_name, CAST(count(*) AS BIGINT) AS copies,
       min(event_id) AS first_event_id, max(event_id) AS last_event_id
FROM file_arrivals GROUP BY bucket, object_key, size_bytes, event_time, received_at, event_name
HAVING count(*) > 1
"""


def file_to_run_latency(spark: SparkSession, tables: str) -> DataFrame:
    """Seconds from each admitted file's first write to its first run."""
    return arr.file_to_run_latency(_arrivals(spark, tables), read_table(spark, tables, "job_runs"))


FILE_TO_RUN_LATENCY_SQL = (
    "WITH "
    + ADMITTED_ARRIVALS_CTE
    + """,
files AS (SELECT decoded_key AS object_key, min(event_time) AS first_written FROM admitted GROUP BY 1),
runs AS (
  SELECT regexp_replace(input_file, '^s3://[^/]*/', '') AS object_key, min(started_on) AS first_run_started,
         count(*) AS runs
  FROM job_runs GROUP BY 1
)
SELECT f.object_key, f.first_written, r.first_run_started,
       CAST(epoch(r.first_run_started) - epoch(f.first_written) AS BIGINT) AS latency_seconds,
       CAST(coalesce(r.runs, 0) AS BIGINT) AS runs
FROM files f LEFT JOIN runs r ON f.object_key = r.object_key
"""
)
