"""Object notifications: the manifest, admission and report locations.

Notifications carry keys URL-encoded (space as ``+``, ``+`` as ``%2B``).
Everything downstream joins on the decoded key, which is also the
``source_file`` of every raw line, so the two sides always agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import decode_key, greatest_row, is_admitted_key, key_format, size_mb


def with_decoded_key(arrivals: DataFrame, source: str = "object_key", target: str = "decoded_key") -> DataFrame:
    """Add the URL-decoded key."""
    return arrivals.withColumn(target, decode_key(source))


def file_manifest(arrivals: DataFrame) -> DataFrame:
    """Every notification with its decoded key, zone, suffix and size in MB.

    ``zone`` is the text before the first ``/`` (empty when there is none);
    ``suffix`` is the text from the last ``.`` of the last path segment
    (empty when there is none).
    """
    key = decode_key("object_key")
    last = F.substring_index(key, "/", -1)
    return arrivals.select(
        "event_id",
        "bucket",
        key.alias("object_key"),
        F.when(F.instr(key, "/") > 0, F.substring_index(key, "/", 1)).otherwise(F.lit("")).alias("zone"),
        F.regexp_extract(last, r"(\.[^.]*)$", 1).alias("suffix"),
        "size_bytes",
        size_mb("size_bytes").alias("size_mb"),
        "event_time",
    )


def admitted_files(arrivals: DataFrame) -> DataFrame:
    """Notifications for keys under ``raw/`` ending in ``.csv``, ``.json`` or
    ``.parquet`` (decoded, case-sensitive); columns unchanged."""
    return arrivals.filter(is_admitted_key(decode_key("object_key")))


def admit_arrivals(arrivals: DataFrame) -> DataFrame:
    """One row per admitted (bucket, decoded key): its format, the size and
    time of its latest notification (ties to the greatest event id), how many
    notifications it had, and whether it was overwritten (more than one
    distinct write time)."""
    adm = with_decoded_key(admitted_files(arrivals))
    agg = adm.groupBy("bucket", "decoded_key").agg(
        greatest_row(["event_time", "event_id"], ["size_bytes", "event_time"]).alias("_latest"),
        F.count(F.lit(1)).alias("notifications"),
        F.count_distinct("event_time").alias("_times"),
    )
    return agg.select(
        "bucket",
        F.col("decoded_key").alias("object_key"),
        key_format("decoded_key").alias("format"),
        F.col("_latest.size_bytes").alias("size_bytes"),
        F.col("_latest.event_time").alias("event_time"),
        "notifications",
        (F.col("_times") > 1).alias("overwritten"),
    )


def admitted_keys(arrivals: DataFrame) -> DataFrame:
    """Distinct decoded keys of admitted notifications, as ``object_key``."""
    return admitted_files(arrivals).select(decode_key("object_key").alias("object_key")).distinct()


def latest_admitted_size(arrivals: DataFrame) -> DataFrame:
    """Per admitted decoded key, ``size_bytes`` of its latest notification by
    event time, then event id."""
    adm = with_decoded_key(admitted_files(arrivals))
    agg = adm.groupBy("decoded_key").agg(greatest_row(["event_time", "event_id"], ["size_bytes"]).alias("_l"))
    return agg.select(F.col("decoded_key").alias("object_key"), F.col("_l.size_bytes").alias("size_bytes"))


def report_key_column(key: str = "object_key"):
    """Where a file's quality report is stored: every ``raw/`` becomes
    ``metadata/``, then every ``.csv`` becomes ``_metadata.json``."""
    k = F.col(key)
    return F.replace(F.replace(k, F.lit("raw/"), F.lit("metadata/")), F.lit(".csv"), F.lit("_metadata.json"))


def report_keys(arrivals: DataFrame) -> DataFrame:
    """Report location per distinct decoded key; ``same_as_input`` flags keys
    the rewrite leaves unchanged, whose report would overwrite the input."""
    keys = arrivals.select(decode_key("object_key").alias("object_key")).distinct()
    rk = report_key_column()
    return keys.select("object_key", rk.alias("report_key"), (rk == F.col("object_key")).alias("same_as_input"))


def ingest_volume_by_day(arrivals: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per day of write time: notifications, distinct keys, admitted
    notifications and their bytes, and notifications received more than an
    hour after the write."""
    key = decode_key("object_key")
    admitted = is_admitted_key(key)
    late = F.col("received_at") > F.col("event_time") + F.expr(f"INTERVAL {late_after_seconds} SECONDS")
    return arrivals.groupBy(F.to_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("notifications"),
        F.count_distinct(key).alias("distinct_keys"),
        F.count_if(admitted).alias("admitted"),
        F.coalesce(F.sum(F.when(admitted, F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("admitted_bytes"),
        F.count_if(late).alias("late"),
    )


def duplicate_notifications(arrivals: DataFrame) -> DataFrame:
    """Notifications delivered more than once: groups equal in every column
    but ``event_id``, with the number of copies and their first and last
    event ids."""
    cols = [c for c in arrivals.columns if c != "event_id"]
    agg = arrivals.groupBy(*cols).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("event_id").alias("first_event_id"),
        F.max("event_id").alias("last_event_id"),
    )
    return agg.filter(F.col("copies") > 1)


def file_to_run_latency(arrivals: DataFrame, runs: DataFrame) -> DataFrame:
    """Per admitted file: when it was first written, when its first run
    started, the seconds between, and how many runs it had (null and 0 when
    it never ran)."""
    files = with_decoded_key(admitted_files(arrivals)).groupBy(F.col("decoded_key").alias("object_key")).agg(
        F.min("event_time").alias("first_written")
    )
    per_file = runs.groupBy(F.regexp_replace("input_file", r"^s3://[^/]*/", "").alias("object_key")).agg(
        F.min("started_on").alias("first_run_started"), F.count(F.lit(1)).alias("runs")
    )
    out = files.join(per_file, "object_key", "left")
    latency = F.unix_timestamp("first_run_started") - F.unix_timestamp("first_written")
    return out.select(
        "object_key",
        "first_written",
        "first_run_started",
        latency.alias("latency_seconds"),
        F.coalesce(F.col("runs"), F.lit(0)).cast("bigint").alias("runs"),
    )
