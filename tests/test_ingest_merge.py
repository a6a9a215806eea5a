"""Clean loads with quarantine, and merging delta exports into the job table."""

import itertools
from datetime import datetime, timezone

from pyspark.sql import functions as F

from idlescope import schemas
from idlescope.plans.inputs import AuditInputs
from idlescope.sources.ingest import ingest_column_catalog, ingest_job_log, ingest_table_catalog
from idlescope.sources.jobs_table import latest_job_versions, merge_job_log_delta
from tests.helpers import spark_rows


def t(day, hour=0):
    return datetime(2024, 5, day, hour, tzinfo=timezone.utc)


def job_row(job_id, state="DONE", start=t(1), export=t(2), user="a@example.com", query="SELECT 1"):
    return (job_id, "p", user, "QUERY", "SELECT", state, "US", t(1), start, None, export, None,
            None, None, None, query, [], None)


def test_ingest_job_log_quarantines_with_reasons(spark):
    rows = [job_row(1), job_row(1), job_row(1, export=t(3)),
            job_row(2, state="PENDING", start=None),
            job_row(3, state="RUNNING", start=None),
            job_row(None), job_row(4, state="LOST"), job_row(5, user=None)]
    loaded = ingest_job_log(spark.createDataFrame(rows, schemas.JOB_LOG))
    assert sorted((r.job_id, r.export_time) for r in loaded.clean.collect()) == [
        (1, t(2).replace(tzinfo=None)), (1, t(3).replace(tzinfo=None)),
        (2, t(2).replace(tzinfo=None))]
    reasons = {r.job_id: r.reason for r in loaded.quarantine.collect()}
    assert reasons == {3: "start_time_is_null", None: "job_id_is_null", 4: "unknown_state",
                       5: "user_email_is_null"}


def test_catalog_loaders_keep_one_row_per_key(spark, sf001):
    inputs = AuditInputs(spark, sf001)
    tables = ingest_table_catalog(inputs.table_catalog).clean
    assert tables.count() == tables.select("project_id", "dataset_id", "table_id").distinct().count()
    columns = ingest_column_catalog(inputs.column_catalog).clean
    key = ["table_catalog", "table_schema", "table_name", "column_name"]
    assert columns.count() == columns.select(*key).distinct().count()


def test_merge_is_idempotent_and_order_free(spark, sf001):
    inputs = AuditInputs(spark, sf001)
    target = latest_job_versions(inputs.job_log)
    delta = inputs.job_log_delta
    once = merge_job_log_delta(target, delta)
    expected = spark_rows(once)
    assert spark_rows(merge_job_log_delta(once, delta)) == expected
    pieces = [delta.where(F.col("job_id") % 3 == k) for k in range(3)]
    for order in itertools.permutations(pieces):
        merged = target
        for piece in order:
            merged = merge_job_log_delta(merged, piece)
        assert spark_rows(merged) == expected
    assert once.count() == once.select("job_id").distinct().count()


def test_delta_wins_a_tie_and_older_exports_lose(spark):
    target = spark.createDataFrame([job_row(1, export=t(5), user="old@example.com"),
                                    job_row(2, export=t(5), user="keep@example.com")],
                                   schemas.JOB_LOG)
    delta = spark.createDataFrame([job_row(1, export=t(5), user="new@example.com"),
                                   job_row(2, export=t(4), user="stale@example.com"),
                                   job_row(3, export=t(4), user="added@example.com"),
                                   job_row(None, export=t(9))], schemas.JOB_LOG)
    got = {r.job_id: r.user_email for r in merge_job_log_delta(target, delta).collect()}
    assert got == {1: "new@example.com", 2: "keep@example.com", 3: "added@example.com"}
