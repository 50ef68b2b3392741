"""Reprocessing of files overwritten after their first load.

An object written again under the same key replaces the earlier version.
The fact table doesn't say which file an order came from, so the caller passes
the order ids and source files of the earlier loads. Only orders that an
overwritten file contributed are taken out. The new version's lines are cleaned
and checked exactly as a batch load would, and those whose order id another
file has loaded are left out (the first load wins).

The fact table is a catalog table partitioned by ``year`` and ``month``.
Only the partitions that lose or gain rows are rewritten: their new
contents go to new folders under the run's work folder, and each touched
partition is then pointed at its new folder (or added, or dropped when it
ends up empty). These are catalog metadata changes; no file is deleted, and
the removed rows are kept under the run's folder as well.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import arrivals as arr
from orderlake.operators import cleaning, constraints
from orderlake.operators.routing import run_label as make_run_label
from orderlake.schema import FACT_COLUMNS, FACT_SCHEMA
from orderlake.sinks.writers import new_attempt, write_parquet

PARTITION_COLUMNS = ["year", "month"]


def changed_files(arrivals: DataFrame) -> DataFrame:
    """Admitted keys notified with more than one write time."""
    adm = arr.admit_arrivals(arrivals)
    return adm.filter(F.col("overwritten")).select(F.col("object_key").alias("source_file")).distinct()


def _parse_spec(text: str) -> tuple:
    """``year=2024/month=3`` as ``(2024, 3)``; the default partition is null."""
    values = dict(part.split("=", 1) for part in text.split("/"))
    return tuple(None if values[c] == "__HIVE_DEFAULT_PARTITION__" else int(values[c]) for c in PARTITION_COLUMNS)


def _spec(year, month) -> str:
    def lit(v):
        return "NULL" if v is None else str(int(v))

    return f"year={lit(year)}, month={lit(month)}"


def reprocess_changed_files(
    spark: SparkSession,
    arrivals: DataFrame,
    raw: DataFrame,
    loaded: DataFrame,
    table: str,
    work_root: str,
    at: _dt.datetime | None = None,
    batch_id: str | int = 0,
) -> DataFrame:
    """Replace the stored rows of overwritten files with their new lines.

    ``loaded`` holds the ``order_id`` and ``source_file`` of the lines that
    earlier loads stored. An order that it doesn't name stays as it is.

    Returns the change set: ``change`` is ``removed`` for each stored row
    taken out and ``added`` for each row put in (with its ``source_file``).
    """
    at = at or _dt.datetime.now(_dt.timezone.utc)
    work = f"{work_root.rstrip('/')}/reprocess/run={make_run_label(at, batch_id)}/attempt={new_attempt()}"

    changed = changed_files(arrivals)
    lines = raw.join(changed, "source_file", "left_semi")
    # Every later step needs these ids, and ``loaded`` may be a deduplication of all raw lines: it runs once.
    write_parquet(loaded.join(changed, "source_file", "left_semi").select("order_id").distinct(), f"{work}/ids")
    ids = spark.read.parquet(f"{work}/ids")
    fact = spark.table(table)

    write_parquet(fact.join(ids, "order_id", "left_semi"), f"{work}/removed")
    removed = spark.read.parquet(f"{work}/removed")

    judged = constraints.constraint_rejects(cleaning.transform_sales(lines, at))
    accepted = judged.filter(F.col("accepted")).select(*FACT_COLUMNS, "source_file")
    kept = fact.join(ids, "order_id", "left_anti")
    write_parquet(accepted.join(kept.select("order_id"), "order_id", "left_anti"), f"{work}/added")
    added = spark.read.parquet(f"{work}/added")

    out_removed = removed.select(
        F.lit("removed").alias("change"), *FACT_COLUMNS, F.lit(None).cast("string").alias("source_file")
    )
    out_added = added.select(F.lit("added").alias("change"), *FACT_COLUMNS, "source_file")
    changes = out_removed.unionByName(out_added)

    # The touched months: a short list, one catalog change each.
    touched = removed.select(*PARTITION_COLUMNS).union(added.select(*PARTITION_COLUMNS)).distinct()
    months = sorted((tuple(r) for r in touched.collect()), key=lambda t: tuple(-1 if v is None else v for v in t))
    if not months:
        return changes
    # Orders without a date share a partition, so nulls must match here.
    same_month = F.col("k.year").eqNullSafe(F.col("t.year")) & F.col("k.month").eqNullSafe(F.col("t.month"))
    staying = kept.alias("k").join(touched.alias("t"), same_month, "left_semi")
    rewritten = staying.select(*FACT_COLUMNS).unionByName(added.select(*FACT_COLUMNS))
    parts = f"{work}/partitions"
    rewritten.write.mode("errorifexists").partitionBy(*PARTITION_COLUMNS).parquet(parts)

    existing = {_parse_spec(r[0]) for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    stored = spark.read.schema(FACT_SCHEMA).parquet(parts)
    filled = {tuple(r) for r in stored.select(*PARTITION_COLUMNS).distinct().collect()}
    for year, month in months:
        spec = _spec(year, month)
        folder = f"{parts}/year={'__HIVE_DEFAULT_PARTITION__' if year is None else year}/month={'__HIVE_DEFAULT_PARTITION__' if month is None else month}"
        if (year, month) not in filled:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({spec})")
        elif (year, month) in existing:
            spark.sql(f"ALTER TABLE {table} PARTITION ({spec}) SET LOCATION '{folder}'")
        else:
            spark.sql(f"ALTER TABLE {table} ADD PARTITION ({spec}) LOCATION '{folder}'")
    spark.sql(f"REFRESH TABLE {table}")
    return changes
