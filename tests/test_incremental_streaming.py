"""Incremental and streaming maintenance converge to the batch reports."""

import random
from datetime import datetime, timezone

from pyspark.sql import functions as F

from idlescope.operators.access import last_access_global
from idlescope import schemas
from idlescope.plans import jobs
from idlescope.plans.incremental import (
    WinnersState,
    apply_delta,
    total_logs_from_state,
    total_logs_state,
)
from idlescope.plans.inputs import AuditInputs
from idlescope.plans.reports import total_logs_from_log, used_columns
from idlescope.session import new_work_dir
from tests.helpers import spark_rows


def test_incremental_equals_full_recompute_and_is_idempotent(spark, sf001):
    inputs = AuditInputs(spark, sf001)
    state = total_logs_state(inputs.job_log)
    once = apply_delta(state, inputs.job_log_delta)
    expected = spark_rows(total_logs_from_log(inputs.job_log.unionByName(inputs.job_log_delta)))
    assert spark_rows(total_logs_from_state(once)) == expected
    assert spark_rows(total_logs_from_state(apply_delta(once, inputs.job_log_delta))) == expected


def test_state_forgets_names_when_the_newest_query_names_none(spark):
    # Made-up jobs on one table: the older query names a column, the newer
    # one names none, so after the update the table has no column usage.
    def job(job_id, day, query):
        ref = {"project_id": "p", "dataset_id": "d", "table_id": "t"}
        return (job_id, "p", "analyst@example.com", "QUERY", "SELECT", "DONE", "US", None,
                datetime(2024, 6, day, tzinfo=timezone.utc), None, None, None, None, None,
                None, query, [ref], None)
    older = spark.createDataFrame([job(1, 1, "SELECT amount FROM p.d.t")], schemas.JOB_LOG)
    newer = spark.createDataFrame([job(2, 2, "SELECT * FROM p.d.t")], schemas.JOB_LOG)
    state = WinnersState(spark, new_work_dir(spark, "state"), mine_names=True)
    state.apply(total_logs_state(older))
    assert [r.column_name for r in state.used_columns().collect()] == ["amount"]
    state.apply(total_logs_state(newer))
    assert state.used_columns().count() == 0
    assert spark_rows(state.used_columns()) == spark_rows(
        used_columns(total_logs_from_log(older.unionByName(newer))))


def test_updates_repeat_compact_and_stop_without_harm(spark, sf0001):
    inputs = AuditInputs(spark, sf0001)
    root = new_work_dir(spark, "state")
    state = WinnersState(spark, root)
    parts = [inputs.job_log.where(F.col("job_id") % 3 == i) for i in range(3)]
    for part in (parts[0], parts[1], parts[1]):
        state.apply(total_logs_state(part))
    # A compaction that stopped: its generation was written but never named.
    state.apply(total_logs_state(parts[2]))
    total_logs_state(parts[0]).write.parquet(f"{root}/winners-1")
    expected = spark_rows(total_logs_from_log(inputs.job_log))
    assert spark_rows(total_logs_from_state(state.winners())) == expected
    state.compact()
    assert spark_rows(total_logs_from_state(WinnersState(spark, root).winners())) == expected
    state.apply(total_logs_state(inputs.job_log_delta))
    assert spark_rows(total_logs_from_state(state.winners())) == spark_rows(
        total_logs_from_log(inputs.job_log.unionByName(inputs.job_log_delta)))


def test_streaming_jobs_read_a_log_of_many_files(spark, sf0001):
    folder = new_work_dir(spark, "inputs")
    AuditInputs(spark, sf0001).job_log.repartition(3).write.parquet(f"{folder}/job_log.parquet")
    logs = jobs.run_total_logs(spark, folder)
    assert spark_rows(jobs.run_streaming_total_logs(spark, folder)) == spark_rows(logs)
    assert spark_rows(jobs.run_streaming_table_last_access(spark, folder)) == spark_rows(last_access_global(logs))
    assert spark_rows(jobs.run_streaming_used_columns(spark, folder)) == spark_rows(used_columns(logs))
