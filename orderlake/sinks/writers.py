"""Writers: processed snapshots, the fact table, reports, the run ledger,
bucketed tables and external warehouse tables over JDBC.

Every writer takes its target location from the caller and never deletes
anything: run outputs go to new folders (keyed by run label or batch id and
by attempt, so a retried job or a re-run micro-batch writes beside its
earlier attempt instead of over it), and writes refuse a folder that already
exists. Tables change only by appending or through catalog metadata.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_parquet_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A Parquet table, or an empty frame of ``schema`` when it does not exist
    yet (the first load of a new table)."""
    if path_exists(spark, path):
        try:
            return spark.read.schema(schema).parquet(path)
        except AnalysisException:
            pass
    return spark.createDataFrame([], schema)


def new_attempt() -> str:
    """A fresh attempt id, to keep a retried write beside the earlier one."""
    return uuid.uuid4().hex[:12]


def write_snapshot(processed: DataFrame, root: str, run_label: str, attempt: str) -> str:
    """Write the processed batch as Parquet at
    ``<root>/processed_<label>/attempt=<id>``.

    The label carries the run time and batch id, so concurrent runs never
    share a folder; a retry writes a new attempt folder.
    """
    path = f"{root.rstrip('/')}/processed_{run_label}/attempt={attempt}"
    processed.write.mode("errorifexists").parquet(path)
    return path


def append_parquet(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet table folder."""
    df.write.mode("append").parquet(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Write rows to a new Parquet folder; an existing folder is an error."""
    df.write.mode("errorifexists").parquet(path)


def write_json(df: DataFrame, path: str) -> None:
    """Write rows as JSON Lines documents, one per row, to a new folder."""
    df.write.mode("errorifexists").json(path)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Append rows to an external warehouse table over JDBC.

    Connection details and credentials come from the caller only. The append
    is at-least-once: a retried job appends again, and no key is checked on
    the target.
    """
    df.write.jdbc(url=url, table=table, mode="append", properties=dict(properties))


def spread_over_buckets(df: DataFrame, buckets: int, by: str = "customer_id", spread: int = 16) -> DataFrame:
    """``df`` shuffled so that each bucket is written by up to ``spread`` tasks.

    Rows go by their bucket number and a salt in ``0 .. spread-1`` (a hash of the
    whole row, so task retries are deterministic). A customer holding a large
    share of the rows then does not make one task write its whole bucket. Each
    pair of bucket and salt is a partition of its own, so none gets a double share.
    """
    bucket = F.pmod(F.hash(F.col(by)), F.lit(buckets))
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(spread))
    return df.repartitionById(buckets * spread, (bucket * spread + salt).cast("int"))


def write_bucketed(
    df: DataFrame,
    table: str,
    path: str,
    buckets: int,
    by: str = "customer_id",
    sort_by: str = "order_date",
    spread: int = 16,
) -> None:
    """Store ``df`` as a new catalog table bucketed by ``by`` and sorted by
    ``sort_by`` within each bucket, at ``path``.

    Aggregations and joins on the bucket column then read co-located data and
    plan no exchange; the sort gives Parquet min/max statistics on dates.

    Each bucket has up to ``spread`` files (``spread_over_buckets``).
    """
    (
        spread_over_buckets(df, buckets, by, spread)
        .write.mode("errorifexists")
        .bucketBy(buckets, by)
        .sortBy(sort_by)
        .option("path", path)
        .saveAsTable(table)
    )
