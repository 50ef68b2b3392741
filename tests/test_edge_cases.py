"""Small inline rows for the cleaning, profiling, constraint, routing and
report rules. All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from orderlake.operators import arrivals, cleaning, constraints, routing
from orderlake.schema import FACT_COLUMNS, RAW_WITH_SOURCE

AT = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)


def raw_rows(spark, rows):
    """Raw lines from partial dicts; unspecified columns get valid text."""
    base = {
        "order_id": "O1",
        "customer_id": "C1",
        "product_id": "P1",
        "product_name": "Lamp",
        "category": "Home",
        "order_date": "2024-03-05",
        "quantity": "2",
        "unit_price": "5.00",
        "sales_amount": "10.00",
        "region": "North",
        "source_file": "raw/2024/03/sales_20240306_0000_0000001.csv",
    }
    full = [tuple({**base, **r}[c] for c in RAW_WITH_SOURCE) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in RAW_WITH_SOURCE))


def test_filters_run_before_dedupe(spark):
    raw = raw_rows(spark, [{"sales_amount": "0", "source_file": "raw/a.csv"}, {"sales_amount": "3.00", "source_file": "raw/b.csv"}])
    out = cleaning.clean_orders(raw).collect()
    assert [(r["sales_amount"], r["source_file"]) for r in out] == [("3.00", "raw/b.csv")]


def test_survivor_is_stable_under_partitioning(spark):
    rows = [{"customer_id": f"C{i}", "source_file": f"raw/f{i % 3}.csv"} for i in range(30)]
    rows.append({"customer_id": None, "source_file": "raw/f0.csv"})
    raw = raw_rows(spark, rows)
    picks = set()
    for n in (1, 3, 7):
        r = cleaning.clean_orders(raw.repartition(n)).collect()
        assert len(r) == 1
        picks.add((r[0]["source_file"], r[0]["customer_id"]))
    assert picks == {("raw/f0.csv", "C0")}


def test_quantity_and_date_typing(spark):
    raw = raw_rows(
        spark,
        [
            {"order_id": "Q1", "quantity": "2.7"},
            {"order_id": "Q2", "quantity": "x"},
            {"order_id": "Q3", "quantity": "0"},
            {"order_id": "Q4", "quantity": " 3"},
            {"order_id": "Q5", "quantity": "1e1"},
            {"order_id": "Q6", "quantity": "-1"},
            {"order_id": "D1", "order_date": "2024-02-30"},
            {"order_id": "D2", "order_date": "2024-1-5"},
            {"order_id": "D3", "order_date": "2024-03-05 10:11:12"},
        ],
    )
    out = {r["order_id"]: r for r in cleaning.transform_sales(raw, AT).collect()}
    assert [out[k]["quantity"] for k in ["Q1", "Q2", "Q3", "Q4", "Q5", "Q6"]] == [2, None, 0, 3, 10, -1]
    for k in ["D1", "D2", "D3"]:
        assert out[k]["order_date"] is None and out[k]["year"] is None and out[k]["quarter"] is None
    judged = {r["order_id"]: r["violations"] for r in constraints.constraint_rejects(cleaning.transform_sales(raw, AT)).collect()}
    assert judged["Q1"] == [] and judged["Q2"] == ["quantity"]
    assert judged["Q3"] == ["positive_quantity"] and judged["Q6"] == ["positive_quantity"]
    assert judged["D1"] == ["order_date"]


def test_revenue_counts_quantity_twice(spark):
    raw = raw_rows(spark, [{"quantity": "2", "unit_price": "29.99", "sales_amount": "59.98"}])
    row = cleaning.transform_sales(raw, AT).first()
    assert row["revenue"] == pytest.approx(119.96)


def fact_rows(spark, rows):
    base = {
        "order_id": "O1",
        "customer_id": "C1",
        "product_id": "P1",
        "product_name": "Lamp",
        "category": "Home",
        "order_date": dt.date(2024, 3, 5),
        "quantity": 1,
        "unit_price": Decimal("1.00"),
        "sales_amount": Decimal("1.00"),
        "revenue": Decimal("1.00"),
        "year": 2024,
        "month": 3,
        "quarter": 1,
        "region": "North",
        "processed_timestamp": dt.datetime(2024, 3, 6),
    }
    from orderlake.schema import FACT_SCHEMA

    return spark.createDataFrame([tuple({**base, **r}[c] for c in FACT_COLUMNS) for r in rows], FACT_SCHEMA)


def test_admission_and_decoding(spark):
    keys = ["raw/a.csv", "raw/a.json", "raw/a.parquet", "raw/a.CSV", "raw/a.txt", "other/a.csv", "raw/a.csv.tmp",
            "raw/sales+export+1.csv", "raw/x%2By.csv", "raw/bad%zz.csv"]
    df = spark.createDataFrame([(i, "b", k, 10, AT, AT, "ObjectCreated:Put") for i, k in enumerate(keys)],
                               "event_id long, bucket string, object_key string, size_bytes long, event_time timestamp, received_at timestamp, event_name string")
    adm = sorted(r["object_key"] for r in arrivals.admit_arrivals(df).collect())
    assert adm == ["raw/a.csv", "raw/a.json", "raw/a.parquet", "raw/bad%zz.csv", "raw/sales export 1.csv", "raw/x+y.csv"]
    man = {r["event_id"]: r for r in arrivals.file_manifest(df).collect()}
    assert (man[5]["zone"], man[5]["suffix"], man[6]["suffix"]) == ("other", ".csv", ".tmp")


def test_missing_report_routes_to_main_job(spark):
    files = spark.createDataFrame([("raw/a.csv",), ("raw/b.csv",), ("raw/c.csv",)], "object_key string")
    reports = spark.createDataFrame(
        [("raw/b.csv", "2024-01-01T00:00:00", "WARNING", 5, ["Found 1 duplicate orders"]),
         ("raw/c.csv", "2024-01-01T00:00:00", None, None, [])],
        "file_name string, processed_at string, validation_status string, total_rows long, issues array<string>",
    )
    routed = {r["object_key"]: r for r in routing.route_files(routing.attach_validation(files, reports)).collect()}
    assert (routed["raw/a.csv"]["validation_status"], routed["raw/a.csv"]["total_rows"], routed["raw/a.csv"]["job_name"]) == ("UNKNOWN", 0, "sales-etl")
    assert routed["raw/b.csv"]["job_name"] == "sales-quality-check"
    assert routed["raw/c.csv"]["validation_status"] == "UNKNOWN"


def test_key_decoding_round_trips_quote_plus(spark):
    import random
    from urllib.parse import quote_plus

    # Made-up object keys for the test, with spaces, pluses, percents and
    # non-ASCII letters.
    rnd = random.Random(3)
    parts = ["raw/", "2024/", "sales ", "export", "+", "%", "ñ", "é", "_", "0", ".csv", "-", "&", "="]
    keys = ["".join(rnd.choice(parts) for _ in range(rnd.randint(2, 9))) for _ in range(300)]
    df = spark.createDataFrame([(k, quote_plus(k, safe="/")) for k in keys], "key string, encoded string")
    from orderlake.functions import decode_key

    got = df.select("key", decode_key("encoded").alias("decoded")).collect()
    assert all(r["key"] == r["decoded"] for r in got)
