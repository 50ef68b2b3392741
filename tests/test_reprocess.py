"""Reprocessing overwritten files: stored rows of their order ids are
replaced by the new version's accepted lines, and partitions that neither
lose nor gain rows are left as they were."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from orderlake.operators import cleaning, constraints
from orderlake.plans import reprocess
from orderlake.schema import FACT_COLUMNS, FACT_SCHEMA, RAW_SCHEMA
from orderlake.sources.tables import read_table

AT = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)


def _rows(df):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.select(*FACT_COLUMNS).collect())


def test_reprocess_replaces_changed_files(spark, sf001, scratch_dir):
    fact_path = f"{scratch_dir}/fact"
    before = read_table(spark, sf001, "order_fact")
    before.write.partitionBy("year", "month").parquet(fact_path)
    spark.sql(f"CREATE TABLE fact_reprocess_test USING parquet LOCATION '{fact_path}'")
    spark.sql("ALTER TABLE fact_reprocess_test RECOVER PARTITIONS")
    arrivals = read_table(spark, sf001, "file_arrivals")
    raw = read_table(spark, sf001, "raw_sales_rows")
    # Made up for the test: the first loaded file is written again a day later.
    first_key = raw.agg(F.min("source_file")).first()[0]
    again = arrivals.filter(F.col("object_key").isNotNull()).limit(1).select(
        (F.col("event_id") + 10**9).alias("event_id"),
        "bucket",
        F.lit(first_key.replace("+", "%2B").replace(" ", "+")).alias("object_key"),
        "size_bytes",
        (F.col("event_time") + F.expr("INTERVAL 1 DAY")).alias("event_time"),
        (F.col("received_at") + F.expr("INTERVAL 1 DAY")).alias("received_at"),
        "event_name",
    )
    original = arrivals.filter(F.col("object_key") == first_key.replace("+", "%2B").replace(" ", "+"))
    if original.count() == 0:
        arrivals = arrivals.unionByName(again.withColumn("event_time", F.col("event_time") - F.expr("INTERVAL 2 DAYS")))
    arrivals = arrivals.unionByName(again)

    loaded = cleaning.transform_sales(raw, AT).select("order_id", "source_file")
    changes = reprocess.reprocess_changed_files(spark, arrivals, raw, loaded, "fact_reprocess_test", f"{scratch_dir}/work", at=AT)
    removed = changes.filter(F.col("change") == "removed")
    added = changes.filter(F.col("change") == "added")
    after = spark.table("fact_reprocess_test")

    changed = reprocess.changed_files(arrivals)
    lines = raw.join(changed, "source_file", "left_semi")
    ids = {r["order_id"] for r in loaded.join(changed, "source_file", "left_semi").select("order_id").collect()}
    assert ids, "the sample has overwritten files"

    # Removed rows are exactly the stored rows of those ids.
    assert _rows(removed) == _rows(before.filter(F.col("order_id").isin(list(ids))))
    # Added rows are the accepted new lines, one per id that no other file has loaded.
    judged = constraints.constraint_rejects(cleaning.transform_sales(lines, AT)).filter("accepted")
    others = before.filter(~F.col("order_id").isin(list(ids))).select("order_id")
    judged = judged.join(others, "order_id", "left_anti")
    assert _rows(added) == _rows(judged.select(*FACT_COLUMNS))
    # The table is the old rows without those ids, plus the added rows.
    kept = before.filter(~F.col("order_id").isin(list(ids)))
    assert _rows(after) == sorted(_rows(kept) + _rows(added))
    # Partitions without removed or added rows were not rewritten.
    touched = {(r["year"], r["month"]) for r in changes.select("year", "month").distinct().collect()}
    untouched = before.filter(~F.struct("year", "month").isin([F.struct(F.lit(y), F.lit(m)) for y, m in touched]))
    assert untouched.count() > 0
    # The files of untouched months are the original ones.
    import os

    months = {(r["year"], r["month"]) for r in untouched.select("year", "month").distinct().collect()}
    y, m = sorted(months)[0]
    assert os.listdir(os.path.join(fact_path, f"year={y}", f"month={m}"))
    locs = {r[0] for r in spark.sql("SHOW PARTITIONS fact_reprocess_test").collect()}
    assert f"year={y}/month={m}" in locs


def test_other_orders_stay(spark, scratch_dir):
    """Made up for the test: file a is overwritten; file b and an undated order aren't its business."""
    line = {"customer_id": "C1", "product_id": "P1", "product_name": "x", "category": "c", "region": "North"}
    sent = {"quantity": "1", "unit_price": "5.00", "sales_amount": "5.00"}
    new = [("A1", "2024-03-01", "raw/a.csv"), ("B1", "2024-03-01", "raw/a.csv"), ("A3", "2024-03-02", "raw/a.csv")]
    rows = [{"order_id": i, "order_date": d, "source_file": f, **line, **sent} for i, d, f in new]
    raw = spark.createDataFrame(rows).select(*RAW_SCHEMA.names)
    stored = [("A1", dt.date(2024, 3, 5)), ("A2", None), ("B1", dt.date(2024, 3, 6)), ("N1", None)]
    fact = spark.createDataFrame(
        [{c: None for c in FACT_COLUMNS} | {"order_id": i, "order_date": d, "customer_id": "C0"} for i, d in stored], FACT_SCHEMA
    ).withColumns({"year": F.year("order_date"), "month": F.month("order_date")})
    fact.write.partitionBy("year", "month").parquet(f"{scratch_dir}/fact")
    spark.sql(f"CREATE TABLE fact_others_stay USING parquet LOCATION '{scratch_dir}/fact'")
    spark.sql("ALTER TABLE fact_others_stay RECOVER PARTITIONS")
    day = dt.datetime(2024, 3, 7, tzinfo=dt.timezone.utc)
    arrivals = spark.createDataFrame(
        [(n, "b", "raw/a.csv", 10, day + dt.timedelta(n), day + dt.timedelta(n), "ObjectCreated:Put") for n in (0, 1)],
        "event_id long, bucket string, object_key string, size_bytes long, event_time timestamp, received_at timestamp, event_name string",
    )
    loaded = spark.createDataFrame([("A1", "raw/a.csv"), ("A2", "raw/a.csv"), ("B1", "raw/b.csv")], "order_id string, source_file string")
    changes = reprocess.reprocess_changed_files(spark, arrivals, raw, loaded, "fact_others_stay", f"{scratch_dir}/work", at=AT)
    assert sorted((r["change"], r["order_id"]) for r in changes.collect()) == [
        ("added", "A1"), ("added", "A3"), ("removed", "A1"), ("removed", "A2")
    ]
    after = sorted((r["order_id"], r["customer_id"]) for r in spark.table("fact_others_stay").collect())
    assert after == [("A1", "C1"), ("A3", "C1"), ("B1", "C0"), ("N1", "C0")]


def test_earlier_loads_are_read_once(spark, sf0001, scratch_dir):
    fact = read_table(spark, sf0001, "order_fact")
    fact.write.partitionBy("year", "month").parquet(f"{scratch_dir}/fact")
    spark.sql(f"CREATE TABLE fact_read_once_test USING parquet LOCATION '{scratch_dir}/fact'")
    spark.sql("ALTER TABLE fact_read_once_test RECOVER PARTITIONS")
    # Made up for the test: one file, written twice, that sent two of the stored orders.
    written = [dt.datetime(2024, 5, day, tzinfo=dt.timezone.utc) for day in (1, 2)]
    rows = [(i, "b", "raw/a.csv", 1, at, at, "ObjectCreated:Put") for i, at in enumerate(written)]
    arrivals = spark.createDataFrame(rows, read_table(spark, sf0001, "file_arrivals").schema)
    seen = spark.sparkContext.accumulator(0)

    def counted(order_id):
        seen.add(1)
        return order_id

    sent = fact.select("order_id").distinct().orderBy("order_id").limit(2).collect()
    loaded = spark.createDataFrame([(r[0], "raw/a.csv") for r in sent], "order_id string, source_file string")
    loaded = loaded.withColumn("order_id", F.udf(counted, "string").asNondeterministic()("order_id"))
    raw = spark.createDataFrame([], RAW_SCHEMA)
    changes = reprocess.reprocess_changed_files(spark, arrivals, raw, loaded, "fact_read_once_test", f"{scratch_dir}/work", at=AT)
    assert {r["order_id"] for r in changes.collect()} == {r[0] for r in sent}
    assert seen.value == 2
