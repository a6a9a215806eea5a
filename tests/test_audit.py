"""The audit entry point: validation, empty inputs, reruns and restarts."""

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from idlescope import schemas
from idlescope.__main__ import main
from idlescope.plans import reports
from idlescope.plans.audit import organization_audit, report_path, usage_audit
from idlescope.plans.inputs import AuditInputs
from idlescope.session import new_work_dir
from idlescope.sources.reports import read_report
from idlescope.sources.scans import scan_column_catalog
from tests.helpers import spark_rows

AS_OF = date(2024, 7, 1)


@pytest.fixture(scope="module")
def inputs(spark, sf0001):
    return AuditInputs(spark, sf0001)


def run(spark, inputs, out, **kwargs):
    return usage_audit(spark, inputs.job_log, inputs.table_catalog, inputs.column_catalog, out,
                       as_of=AS_OF, **kwargs)


def stored(spark, out):
    return {name: spark_rows(read_report(spark, report_path(out, name), schema))
            for name, schema in schemas.REPORT_SCHEMAS.items()
            if os.path.exists(report_path(out, name).replace("file:", ""))}


@pytest.mark.parametrize("kwargs", [
    {"checks": ["unused_tables", "unused_views"]},
    {"checks": ["unused_tables"], "discount": 1.5},
    {"checks": ["unused_tables"], "discount": "five percent"},
])
def test_invalid_arguments_write_nothing(spark, inputs, tmp_path, kwargs):
    out = str(tmp_path / "audit")
    with pytest.raises(ValueError):
        run(spark, inputs, out, **kwargs)
    assert not os.path.exists(out)


def test_checks_select_reports(spark, inputs):
    out = new_work_dir(spark, "audit")
    counts = {r.report: r.rows for r in run(spark, inputs, out, checks=["unused_tables"]).collect()}
    assert set(counts) == {"total_logs", "unused_tables"}
    out = new_work_dir(spark, "audit")
    counts = {r.report: r.rows for r in run(spark, inputs, out, checks=[]).collect()}
    assert set(counts) == {"total_logs"}


def test_rerun_and_restart_leave_one_clean_run(spark, inputs):
    clean_dir = new_work_dir(spark, "audit")
    clean_counts = spark_rows(run(spark, inputs, clean_dir,
                                  checks=["unused_tables", "unused_columns"]))
    clean = stored(spark, clean_dir)

    out = new_work_dir(spark, "audit")
    # What a stop part-way leaves: doubled rows, rows of another run and an
    # uncommitted task folder.
    logs = read_report(spark, report_path(clean_dir, "total_logs"))
    for _ in range(2):
        logs.write.mode("append").parquet(report_path(out, "total_logs"))
    logs.limit(3).write.mode("append").parquet(report_path(out, "unused_tables") + "_x")
    read_report(spark, report_path(clean_dir, "unused_tables")).where(
        F.col("severity_groups") == "never used").write.mode("append").parquet(
        report_path(out, "unused_tables"))
    logs.select("query").write.mode("append").text(
        report_path(out, "used_columns") + "/_temporary/0/task")

    for _ in range(2):
        counts = run(spark, inputs, out, checks=["unused_tables", "unused_columns"])
        assert spark_rows(counts) == clean_counts
        assert stored(spark, out) == clean


def test_empty_inputs_give_empty_reports_with_full_schemas(spark, tmp_path):
    empty_jobs = spark.createDataFrame([], schemas.JOB_LOG)
    empty_tables = spark.createDataFrame([], schemas.TABLE_CATALOG)
    empty_columns = spark.createDataFrame([], schemas.COLUMN_CATALOG)
    out = new_work_dir(spark, "audit")
    counts = usage_audit(spark, empty_jobs, empty_tables, empty_columns, out, as_of=AS_OF)
    assert {r.report: r.rows for r in counts.collect()} == {
        "total_logs": 0, "unused_tables": 0, "used_columns": 0, "unused_columns": 0}
    for name, schema in schemas.REPORT_SCHEMAS.items():
        back = spark.read.parquet(report_path(out, name))
        assert back.schema.simpleString() == schema.simpleString()


def test_scoped_audit_is_the_full_one_for_the_chosen_datasets(spark, inputs):
    full, scoped, empty = (new_work_dir(spark, "audit") for _ in range(3))
    chosen = inputs.datasets.where("location = 'US'").selectExpr(
        "catalog_name AS project_id", "schema_name AS dataset_id")
    run(spark, inputs, full)
    run(spark, inputs, scoped, datasets=chosen)
    run(spark, inputs, empty, datasets=chosen.limit(0))
    names = {tuple(r) for r in chosen.collect()}
    tables = {key: stored(spark, folder)["unused_tables"] for key, folder in
              [("full", full), ("scoped", scoped), ("empty", empty)]}
    place = [schemas.UNUSED_TABLES.fieldNames().index(c) for c in ("project_id", "dataset_id")]
    expected = {row: n for row, n in tables["full"].items() if tuple(row[i] for i in place) in names}
    assert expected and expected != tables["full"] and tables["scoped"] == expected
    columns = stored(spark, scoped)["unused_columns"]
    assert columns and not columns - stored(spark, full)["unused_columns"]
    assert not tables["empty"] and not stored(spark, empty)["unused_columns"]


def test_organization_audit_names_skipped_sources_and_replaces_tables(spark, inputs):
    work = new_work_dir(spark, "sources")
    inputs.job_log.write.parquet(f"{work}/log")
    spark.range(1).write.option("path", f"{work}/earlier").mode("overwrite").saveAsTable("org_unused_tables")
    for sources in ([f"{work}/log", f"{work}/missing"], [f"{work}/missing"]):
        out = new_work_dir(spark, "reports")
        status = organization_audit(spark, sources, inputs.table_catalog, out, "org_", AS_OF)
        assert [r.source for r in status.collect() if not r.readable] == [f"{work}/missing"]
        table = read_report(spark, "org_unused_tables", schemas.UNUSED_TABLES, as_table=True)
        assert table.schema == schemas.UNUSED_TABLES and table.count() > 0
        logged = spark.table("org_total_logs")
        assert logged.columns == schemas.TOTAL_LOGS.fieldNames() and logged.isEmpty() == (len(sources) == 1)
    for name in ("org_total_logs", "org_unused_tables"):
        spark.sql(f"DROP TABLE {name}")


def test_organization_audit_of_columns_equals_the_reports_over_the_readable_logs(spark, inputs):
    work = new_work_dir(spark, "sources")
    parts = [inputs.job_log.where(f"job_id % 3 = {k}") for k in range(3)]
    for k in (0, 1):
        parts[k].write.parquet(f"{work}/{k}")
    for readable, log in ((True, parts[0].unionByName(parts[1])), (False, parts[0].limit(0))):
        out = new_work_dir(spark, "reports")
        sources = [f"{work}/{k}" if readable else f"{work}/none-{k}" for k in range(3)]
        status = organization_audit(spark, sources, None, out, "cols_", AS_OF, column_catalog=inputs.column_catalog)
        assert [r.readable for r in status.collect()] == [readable, readable, False]
        used = reports.used_columns(reports.total_logs_from_log(log))
        unused = reports.unused_columns(scan_column_catalog(inputs.column_catalog), used, AS_OF)
        assert spark_rows(spark.table("cols_used_columns")) == spark_rows(used)
        assert spark_rows(spark.table("cols_unused_columns")) == spark_rows(unused)
        assert readable or {r.severity_group for r in unused.collect()} == {"more than 6"}
    for name in ("total_logs", "used_columns", "unused_columns"):
        spark.sql(f"DROP TABLE cols_{name}")


def test_command_line_reads_several_sources(spark, inputs, sf0001, capsys):
    out = new_work_dir(spark, "reports")
    main(["--input-dir", sf0001, "--output-dir", out, "--check", "unused_columns", "--table-prefix", "cli_",
          "--source", f"{sf0001}/job_log.parquet", "--source", f"{out}/missing"])
    printed = capsys.readouterr().out
    assert f"{out}/missing\tskipped" in printed and f"job_log.parquet\t{inputs.job_log.count()}" in printed
    assert spark.table("cli_unused_columns").count() > 0 and not spark.catalog.tableExists("cli_unused_tables")
    for name in ("total_logs", "used_columns", "unused_columns"):
        spark.sql(f"DROP TABLE cli_{name}")
