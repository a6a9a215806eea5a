"""Scans, report storage and unreadable sources."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from idlescope import schemas
from idlescope.plans.inputs import AuditInputs
from idlescope.plans.reports import total_logs_from_log
from idlescope.session import new_work_dir
from idlescope.sources.reports import conform, read_report, write_report
from idlescope.sources.scans import (
    list_datasets,
    scan_job_log,
    scan_job_log_per_project,
    scan_readable_sources,
)
from tests.helpers import spark_rows


def test_report_round_trip_keeps_types_nulls_and_text(spark):
    rows = [("ü@example.com", None, date(2024, 1, 1), "p", "d", "Tëst_1", "SELECT 'x'\n", 1),
            (None, "QUERY", None, "p", "d", "t", None, 1)]
    df = spark.createDataFrame(rows, schemas.TOTAL_LOGS)
    target = new_work_dir(spark, "report")
    write_report(df, target, schemas.TOTAL_LOGS)
    write_report(df, target, schemas.TOTAL_LOGS)
    back = read_report(spark, target, schemas.TOTAL_LOGS)
    assert back.schema == schemas.TOTAL_LOGS
    assert spark_rows(back) == spark_rows(df)


def test_write_replaces_content_with_another_schema(spark):
    target = new_work_dir(spark, "report")
    spark.createDataFrame([(1, "x")], "a int, b string").write.parquet(target)
    write_report(spark.createDataFrame([], schemas.TOTAL_LOGS), target, schemas.TOTAL_LOGS)
    back = spark.read.parquet(target)
    assert back.count() == 0
    assert back.columns == schemas.TOTAL_LOGS.fieldNames()


def test_reading_a_report_never_written_is_an_error(spark):
    with pytest.raises(AnalysisException):
        read_report(spark, new_work_dir(spark, "missing"), schemas.TOTAL_LOGS).count()


def test_conform_rejects_bad_values(spark):
    df = spark.createDataFrame([("u", "QUERY", "not a date", "p", "d", "t", "q", 1)],
                               "user_email string, job_type string, last_run_date string, "
                               "project_id string, dataset_id string, table_id string, "
                               "query string, last_call int")
    with pytest.raises(Exception):
        conform(df, schemas.TOTAL_LOGS).collect()


def test_conform_accepts_midnight_timestamps_and_int_ranks(spark):
    df = spark.createDataFrame([("u", "QUERY", "2024-01-02 00:00:00", "p", "d", "t", "q", 1)],
                               "user_email string, job_type string, last_run_date string, "
                               "project_id string, dataset_id string, table_id string, "
                               "query string, last_call int")
    out = conform(df.withColumn("last_run_date", F.to_timestamp("last_run_date")),
                  schemas.TOTAL_LOGS)
    assert out.schema == schemas.TOTAL_LOGS
    assert out.first()["last_run_date"] == date(2024, 1, 2)


def test_per_project_scans_stack_to_one_scan(spark, sf001):
    inputs = AuditInputs(spark, sf001)
    projects = [r[0] for r in inputs.projects.select("project_id").collect()]
    assert spark_rows(scan_job_log_per_project(inputs.job_log, projects)) == spark_rows(
        scan_job_log(inputs.job_log, inputs.projects))


def test_scan_pushes_region_filter_into_the_reader(spark, sf001):
    plan = scan_job_log(AuditInputs(spark, sf001).job_log)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PushedFilters" in plan and "location" in plan


def test_list_datasets_scope(spark, sf001):
    inputs = AuditInputs(spark, sf001)
    every = list_datasets(inputs.datasets, inputs.projects).collect()
    first = every[0]
    scoped = list_datasets(inputs.datasets, inputs.projects,
                           scope=[(first.project_id, first.dataset_id)]).collect()
    assert scoped == [first]
    by_project = list_datasets(inputs.datasets, inputs.projects, scope=[first.project_id])
    assert {r.project_id for r in by_project.collect()} == {first.project_id}


def test_unreadable_sources_are_reported_not_fatal(spark, sf0001):
    log = AuditInputs(spark, sf0001).job_log
    work = new_work_dir(spark, "sources")
    halves = [log.where(F.col("job_id") % 2 == k) for k in (0, 1)]
    for k, half in enumerate(halves):
        half.write.parquet(f"{work}/part{k}")
    spark.createDataFrame([("made-up text, not a table",)], "value string").write.text(
        f"{work}/junk")
    sources = [f"{work}/part0", f"{work}/missing", f"{work}/junk", f"{work}/part1"]
    data, status = scan_readable_sources(spark, sources, schemas.JOB_LOG)
    got = {r.source: (r.readable, r.rows) for r in status.collect()}
    assert got[f"{work}/missing"] == (False, None)
    assert got[f"{work}/junk"] == (False, None)
    assert got[f"{work}/part0"][0] and got[f"{work}/part1"][0]
    assert got[f"{work}/part0"][1] + got[f"{work}/part1"][1] == log.count()
    assert spark_rows(data) == spark_rows(log)


def test_damaged_data_and_columns_of_another_type_are_unreadable(spark, sf0001, tmp_path):
    log = AuditInputs(spark, sf0001).job_log.limit(3000)
    good, damaged, text = (str(tmp_path / name) for name in ("good", "damaged", "text"))
    log.write.parquet(good)
    log.coalesce(1).write.parquet(damaged)
    log.withColumn("job_id", F.col("job_id").cast("string")).write.parquet(text)
    (file,) = (tmp_path / "damaged").glob("*.parquet")
    content = bytearray(file.read_bytes())
    content[4:len(content) // 2] = b"\xff" * (len(content) // 2 - 4)  # the footer at the end stays as it was
    file.write_bytes(content)
    (tmp_path / "damaged" / f".{file.name}.crc").unlink()
    data, status = scan_readable_sources(spark, [damaged, good, text])
    assert {r.source: r.readable for r in status.collect()} == {damaged: False, good: True, text: False}
    assert spark_rows(data) == spark_rows(spark.read.parquet(good))


def test_total_logs_ignores_other_regions_and_null_text(spark):
    ref = {"project_id": "p", "dataset_id": "d", "table_id": "t"}
    rows = [(1, "p", "a@example.com", "QUERY", None, "DONE", "EU", None, None, None, None,
             None, None, None, None, "SELECT x FROM t", [ref], None),
            (2, "p", "b@example.com", "LOAD", None, "DONE", "US", None, None, None, None,
             None, None, None, None, None, [ref], None),
            (3, "p", "c@example.com", "QUERY", None, "DONE", "US", None, None, None, None,
             None, None, None, None, "   ", [ref, ref], None)]
    logs = total_logs_from_log(spark.createDataFrame(rows, schemas.JOB_LOG))
    assert [r.user_email for r in logs.collect()] == ["c@example.com"]
