"""Physical plans: filters and projections reach the scan, top-k is a
per-task top-k, deduplication limits rows before the shuffle, bucketed
tables aggregate without an exchange, and no Python runs in the queries."""

from __future__ import annotations

import pytest

from orderlake.jobs import analytics, profiling
from orderlake.operators import cleaning as C
from orderlake.operators.constraints import enforce_primary_key, flag_stored_keys
from orderlake.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_read_only_their_columns(spark, sf001):
    p = plan(analytics.top_products(spark, sf001))
    assert "TakeOrderedAndProject" in p
    schema = p.split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    assert schema.startswith("struct<order_id:string,product_name:string,category:string,sales_amount:decimal(12,2)")
    assert "customer_id" not in schema and "processed_timestamp" not in schema


def test_dedupe_limits_rows_before_the_shuffle(spark, sf001):
    p = plan(C.clean_orders(read_table(spark, sf001, "raw_sales_rows")))
    assert "WindowGroupLimit" in p and "Partial" in p
    head, _, tail = p.partition("Exchange")
    assert "Partial" in tail


def test_stored_keys_are_flagged_without_another_shuffle_of_the_batch(spark, sf001):
    batch = C.transform_sales(read_table(spark, sf001, "raw_sales_rows"))
    fact = read_table(spark, sf001, "order_fact").union(read_table(spark, sf001, "order_fact"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        flagged = flag_stored_keys(batch, fact)
        assert plan(flagged).count("Exchange hashpartitioning") == 2  # the deduplication and the stored ids
        new = flagged.where("NOT already_stored").select("order_id")
        assert flagged.count() == batch.count()
        assert sorted(new.collect()) == sorted(enforce_primary_key(batch, fact).select("order_id").collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_profile_is_one_partial_aggregate(spark, sf001):
    p = plan(profiling.quality_report(spark, sf001))
    assert p.count("partial_count") >= 1
    assert "Python" not in p


@pytest.mark.parametrize(
    "job",
    [analytics.monthly_trend, analytics.customer_rfm, analytics.regional_performance, profiling.file_null_counts],
)
def test_no_python_in_plans(spark, sf001, job):
    p = plan(job(spark, sf001))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "PythonUDF" not in p


def test_scale_conf_sizes_partitions():
    from orderlake.session import scale_conf

    conf = scale_conf(100 * 1024**4, 8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 524288
    assert int(scale_conf(10 * 1024**2, 8)["spark.sql.shuffle.partitions"]) == 16


def test_command_line_load(spark, sf0001, scratch_dir, capsys):
    from orderlake.__main__ import main

    assert main(["load", "--tables", sf0001, "--fact", f"{scratch_dir}/fact", "--work", f"{scratch_dir}/work"]) == 0
    loaded = int(capsys.readouterr().out.strip().splitlines()[-1])
    assert loaded == spark.read.parquet(f"{scratch_dir}/fact").count() > 0
