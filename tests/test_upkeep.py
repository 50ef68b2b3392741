"""Upkeep of the stored table and its reports: corrections, the monthly report,
the warehouse objects and stalled files. All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob
from decimal import Decimal

import pytest
from orderlake.schema import ARRIVAL_SCHEMA, FACT_COLUMNS, FACT_SCHEMA, RAW_SCHEMA
from orderlake.streaming import stalled

T0 = dt.datetime(2024, 5, 1, 12, 0, tzinfo=dt.timezone.utc)
AT = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)


def _order(order_id, customer="C1", day=dt.date(2024, 5, 1), amount="10.00", quantity=1, category="Home", loaded=T0, name="Lamp"):
    amount = Decimal(amount)
    return (order_id, customer, "P1", name, category, day, quantity, amount, amount, amount * quantity,
            day.year, day.month, (day.month + 2) // 3, "North", loaded)


def _fact(spark, rows):
    named = [dict(zip(["order_id", "customer_id", "product_id", "product_name", "category", "order_date", "quantity", "unit_price",
                       "sales_amount", "revenue", "year", "month", "quarter", "region", "processed_timestamp"], r, strict=True)) for r in rows]
    return spark.createDataFrame([tuple(n[c] for c in FACT_COLUMNS) for n in named], FACT_SCHEMA)


def _line(order_id, file, amount="20.00", quantity="1", category="Home"):
    return (order_id, "C1", "P1", "Lamp", category, "2024-05-01", quantity, "20.00", amount, "North", file)


def _raw(spark, lines):
    names = "order_id customer_id product_id product_name category order_date quantity unit_price sales_amount region source_file".split()
    rows = [dict(zip(names, line, strict=True)) for line in lines]
    return spark.createDataFrame([tuple(r[c] for c in RAW_SCHEMA.names) for r in rows], RAW_SCHEMA)


def _arrivals(spark, written):
    rows = [(i, "b", key, 1, at, at, "ObjectCreated:Put") for i, (key, at) in enumerate(written)]
    return spark.createDataFrame(rows, ARRIVAL_SCHEMA)


@pytest.mark.parametrize("runs_first", [False, True])
def test_stalled_files_are_reported_once(spark, scratch_dir, runs_first):
    minute = dt.timedelta(minutes=1)
    notified = [("raw/a+1.csv", T0), ("raw/a+1.csv", T0), ("raw/b.csv", T0), ("raw/c.csv", T0), ("raw/c.csv", T0 + 90 * minute), ("other/d.csv", T0)]
    ran = [("s3://b/raw/b.csv", T0 + 60 * minute), ("s3://b/raw/c.csv", T0 + 30 * minute), ("s3://b/raw/a 1.csv", T0 + 61 * minute)]
    later = ([("raw/e.csv", T0 - 600 * minute)], [("s3://b/raw/c.csv", T0 + 95 * minute)])

    def put(keys, runs):
        if keys:
            _arrivals(spark, keys).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/notified")
        if runs:
            spark.createDataFrame(runs, "input_file string, started_on timestamp").coalesce(1).write.mode("append").parquet(f"{scratch_dir}/runs")

    def watch():
        streams = [spark.readStream.schema(spark.read.parquet(p).schema).option("maxFilesPerTrigger", 1).parquet(p) for p in (f"{scratch_dir}/notified", f"{scratch_dir}/runs")]
        stalled.stream_stalled_files(*streams, f"{scratch_dir}/report", f"{scratch_dir}/checkpoint").awaitTermination()
        return sorted((r["object_key"], r["notifications"]) for r in stalled.stalled_files(spark, f"{scratch_dir}/report", AT).collect())

    halves = [(notified[:1], ran), (notified[1:], None)] if runs_first else [(notified, ran[:1]), (None, ran[1:])]
    put(*halves[0])
    watch()
    put(*halves[1])
    assert watch() == [("raw/a 1.csv", 2), ("raw/c.csv", 1)]
    put(*later)
    assert watch() == watch() == [("raw/a 1.csv", 2), ("raw/e.csv", 1)]
    assert stalled.stalled_files(spark, f"{scratch_dir}/report", T0 - 300 * minute).count() == 1
