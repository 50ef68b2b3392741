"""Jobs over the job service's run history (``job_runs``) and audits of the
stored fact table's key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.jobs import columns
from orderlake.operators import fact as fact_ops
from orderlake.operators import runs as ops
from orderlake.schema import MAIN_JOB
from orderlake.sources.tables import read_table


def _runs(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "job_runs")


def recent_runs(spark: SparkSession, tables: str, job: str = MAIN_JOB, n: int = 10) -> DataFrame:
    """The ten latest runs of the main job."""
    return ops.recent_runs(_runs(spark, tables), job, n)


RECENT_RUNS_SQL = f"""
SELECT run_id, state, started_on, execution_time, error_message FROM job_runs
WHERE job_name = '{MAIN_JOB}' ORDER BY started_on DESC NULLS LAST, run_id ASC LIMIT 10
"""


def run_ledger(spark: SparkSession, tables: str) -> DataFrame:
    """One ledger row per run."""
    return ops.run_ledger(_runs(spark, tables))


RUN_LEDGER_SQL = """
SELECT run_id, job_name, regexp_replace(input_file, '^s3://[^/]*/', '') AS input_file, validation_status,
       CAST(total_rows AS BIGINT) AS total_rows, started_on, state, execution_time AS execution_seconds,
       error_message
FROM job_runs
"""


def job_run_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Runs per job and day by outcome, with durations."""
    return columns(
        ops.job_run_summary(_runs(spark, tables)),
        ["job_name", "run_date", "runs", "succeeded", "failed", "running", "retries", "total_seconds", "max_seconds"],
    )


JOB_RUN_SUMMARY_SQL = """
SELECT job_name, CAST(timezone('UTC', started_on) AS DATE) AS run_date, CAST(count(*) AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE state = 'SUCCEEDED') AS BIGINT) AS succeeded,
       CAST(count(*) FILTER (WHERE state IN ('FAILED', 'TIMEOUT')) AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE state = 'RUNNING') AS BIGINT) AS running,
       CAST(count(*) FILTER (WHERE attempt > 0) AS BIGINT) AS retries,
       CAST(sum(execution_time) AS BIGINT) AS total_seconds, max(execution_time) AS max_seconds
FROM job_runs GROUP BY 1, 2
"""


def files_to_rerun(spark: SparkSession, tables: str) -> DataFrame:
    """Files whose latest run failed, timed out or was stopped."""
    return columns(
        ops.files_to_rerun(_runs(spark, tables)), ["input_file", "job_name", "run_id", "state", "error_message", "runs"]
    )


FILES_TO_RERUN_SQL = """
SELECT input_file, job_name, run_id, state, error_message, CAST(n AS BIGINT) AS runs FROM (
  SELECT *, row_number() OVER (PARTITION BY input_file ORDER BY started_on DESC, attempt DESC, run_id DESC) AS rn,
         count(*) OVER (PARTITION BY input_file) AS n
  FROM job_runs
) WHERE rn = 1 AND state IN ('FAILED', 'TIMEOUT', 'STOPPED')
"""


def fact_key_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Order ids stored more than once, repeats versus conflicting copies."""
    return columns(
        fact_ops.fact_key_audit(read_table(spark, tables, "order_fact")),
        ["order_id", "copies", "variants", "loads", "first_loaded", "last_loaded"],
    )


FACT_KEY_AUDIT_SQL = """
SELECT order_id, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT (order_id, customer_id, product_id, product_name, category, order_date, quantity,
                            unit_price, sales_amount, revenue, year, month, quarter, region, processed_timestamp))
            AS BIGINT) AS variants,
       CAST(count(DISTINCT processed_timestamp) AS BIGINT) AS loads,
       min(processed_timestamp) AS first_loaded, max(processed_timestamp) AS last_loaded
FROM order_fact GROUP BY order_id HAVING count(*) > 1
"""
