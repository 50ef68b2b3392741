"""Files that no run picked up in time, from the streams of notifications and
job runs.

Both streams feed one state per file: when it was written, and when runs for it
started. There is no watermark, so a notification or run counts however late it
comes, and it makes no difference which stream is ahead. A micro-batch emits
the files that it changed; the current report is each file's last state, so
a restart or a replayed batch reports nothing twice, and a run that turns up
late takes its file off the report. The state of a file is as long as its own
history of writings and runs.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions import decode_key
from orderlake.operators.arrivals import admitted_files
from orderlake.operators.runs import strip_bucket
from orderlake.streaming.aggregates import latest_values, upsert_log


def unserved_writings(notifications: DataFrame, runs: DataFrame, wait_minutes: int = 60) -> DataFrame:
    """Per file, as ``unserved``, its writings without a run in the
    ``wait_minutes`` after them, both ends included.

    Notifications of one file with the same time are one writing. The job and
    the state of a run don't matter, and one run may serve several writings.
    """
    nothing = F.lit(None).cast("timestamp")
    written = admitted_files(notifications).select(
        decode_key("object_key").alias("object_key"), F.col("event_time").alias("written_at"), nothing.alias("started_at")
    )
    started = runs.select(strip_bucket().alias("object_key"), nothing.alias("written_at"), F.col("started_on").alias("started_at"))
    history = written.union(started).groupBy("object_key").agg(
        F.collect_list("written_at").alias("_written"), F.collect_set("started_at").alias("_started")
    )

    def writing(at):
        deadline = at + F.expr(f"INTERVAL {wait_minutes} MINUTES")
        copies = F.size(F.filter("_written", lambda w: w == at)).cast("bigint")
        served = F.exists("_started", lambda s: (s >= at) & (s <= deadline))
        return F.struct(at.alias("event_time"), deadline.alias("deadline"), copies.alias("notifications"), served.alias("served"))

    writings = F.transform(F.array_distinct("_written"), writing)
    return history.select("object_key", F.filter(writings, lambda w: ~w["served"]).alias("unserved"))


def stream_stalled_files(
    notifications: DataFrame, runs: DataFrame, out_root: str, checkpoint: str, wait_minutes: int = 60
) -> StreamingQuery:
    """Keep the report of stalled files below ``out_root`` up to date as both streams come in."""
    return (
        unserved_writings(notifications, runs, wait_minutes)
        .writeStream.outputMode("update")
        .foreachBatch(upsert_log(out_root))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stalled_files(spark: SparkSession, out_root: str, as_of: _dt.datetime | None = None) -> DataFrame:
    """The current report: one row per writing whose time was up at ``as_of`` (default: now) without a run."""
    as_of = as_of or _dt.datetime.now(_dt.timezone.utc)
    current = latest_values(spark, out_root, ["object_key"], ["unserved"])
    writings = current.select("object_key", F.explode("unserved").alias("w"))
    due = writings.where(F.col("w.deadline") < F.lit(as_of).cast("timestamp"))
    return due.select("object_key", "w.event_time", "w.deadline", "w.notifications")
