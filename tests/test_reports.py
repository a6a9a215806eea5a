"""Every job against its reference SQL over the sf0.01 tables."""

import pytest

from idlescope.operators import reference_sql as operator_sql
from idlescope.plans import jobs
from idlescope.plans import reference_sql as report_sql
from idlescope.sources import reference_sql as source_sql
from tests.helpers import assert_same_rows

CHECKED = {
    "total_logs": (jobs.run_total_logs, report_sql.TOTAL_LOGS),
    "unused_tables": (jobs.run_unused_tables, report_sql.UNUSED_TABLES),
    "used_columns": (jobs.run_used_columns, report_sql.USED_COLUMNS),
    "unused_columns": (jobs.run_unused_columns, report_sql.UNUSED_COLUMNS),
    "usage_audit": (jobs.run_usage_audit, report_sql.USAGE_AUDIT),
    "idle_cost_by_project": (jobs.run_idle_cost_by_project, report_sql.IDLE_COST_BY_PROJECT),
    "unused_column_counts": (jobs.run_unused_column_counts, report_sql.UNUSED_COLUMN_COUNTS),
    "idle_tables_by_owner": (jobs.run_idle_tables_by_owner, report_sql.IDLE_TABLES_BY_OWNER),
    "dataset_idle_summary": (jobs.run_dataset_idle_summary, report_sql.DATASET_IDLE_SUMMARY),
    "single_user_columns": (jobs.run_single_user_columns, report_sql.SINGLE_USER_COLUMNS),
    "shard_retention": (jobs.run_shard_retention, report_sql.SHARD_RETENTION),
    "idle_refresh_cost": (jobs.run_idle_refresh_cost, report_sql.IDLE_REFRESH_COST),
    "used_columns_full_log": (jobs.run_used_columns_full_log, report_sql.USED_COLUMNS_FULL_LOG),
    "scan_job_log": (jobs.run_scan_job_log, source_sql.SCAN_JOB_LOG),
    "scan_table_catalog": (jobs.run_scan_table_catalog, source_sql.SCAN_TABLE_CATALOG),
    "scan_column_catalog": (jobs.run_scan_column_catalog, source_sql.SCAN_COLUMN_CATALOG),
    "list_datasets": (jobs.run_list_datasets, source_sql.LIST_DATASETS),
    "union_scopes": (jobs.run_union_scopes, source_sql.UNION_SCOPES),
    "write_report": (jobs.run_write_report, source_sql.WRITE_REPORT),
    "read_report": (jobs.run_read_report, source_sql.READ_REPORT),
    "ingest_job_log": (jobs.run_ingest_job_log, source_sql.INGEST_JOB_LOG),
    "ingest_table_catalog": (jobs.run_ingest_table_catalog, source_sql.INGEST_TABLE_CATALOG),
    "ingest_column_catalog": (jobs.run_ingest_column_catalog, source_sql.INGEST_COLUMN_CATALOG),
    "latest_job_versions": (jobs.run_latest_job_versions, source_sql.LATEST_JOB_VERSIONS),
    "merge_job_log_delta": (jobs.run_merge_job_log_delta, source_sql.MERGE_JOB_LOG_DELTA),
    "query_jobs": (jobs.run_query_jobs, operator_sql.QUERY_JOBS),
    "table_references": (jobs.run_table_references, operator_sql.TABLE_REFERENCES),
    "last_access_per_project": (jobs.run_last_access_per_project,
                                report_sql.LAST_ACCESS_PER_PROJECT),
    "last_access_global": (jobs.run_last_access_global, report_sql.LAST_ACCESS_GLOBAL),
    "tables_with_last_access": (jobs.run_tables_with_last_access,
                                report_sql.TABLES_WITH_LAST_ACCESS),
    "classify_tables": (jobs.run_classify_tables, report_sql.CLASSIFY_TABLES),
    "flagged_tables": (jobs.run_flagged_tables, report_sql.FLAGGED_TABLES),
    "table_storage": (jobs.run_table_storage, operator_sql.TABLE_STORAGE),
    "conform_report": (jobs.run_conform_report, report_sql.TOTAL_LOGS),
    "qualified_name": (jobs.run_qualified_name, operator_sql.QUALIFIED_NAME),
    "creation_date": (jobs.run_creation_date, operator_sql.CREATION_DATE),
    "table_type_label": (jobs.run_table_type_label, operator_sql.TABLE_TYPE_LABEL),
    "size_gb": (jobs.run_size_gb, operator_sql.SIZE_GB),
    "monthly_cost": (jobs.run_monthly_cost, operator_sql.MONTHLY_COST),
    "annual_cost": (jobs.run_annual_cost, operator_sql.ANNUAL_COST),
    "last_run_or_sentinel": (jobs.run_last_run_or_sentinel, report_sql.LAST_RUN_OR_SENTINEL),
    "run_date": (jobs.run_run_date, operator_sql.RUN_DATE),
    "age_cutoffs": (jobs.run_age_cutoffs, report_sql.AGE_CUTOFFS),
    "log_table_family": (jobs.run_log_table_family, operator_sql.LOG_TABLE_FAMILY),
    "strip_date_suffix": (jobs.run_strip_date_suffix, operator_sql.STRIP_DATE_SUFFIX),
    "mine_column_refs": (jobs.run_mine_column_refs, operator_sql.MINE_COLUMN_REFS),
    "attribute_columns": (jobs.run_attribute_columns, report_sql.ATTRIBUTE_COLUMNS),
    "newest_column_use": (jobs.run_newest_column_use, report_sql.USED_COLUMNS),
    "column_last_use": (jobs.run_column_last_use, report_sql.COLUMN_LAST_USE),
    "distinct_columns": (jobs.run_distinct_columns, operator_sql.DISTINCT_COLUMNS),
    "columns_with_last_use": (jobs.run_columns_with_last_use, report_sql.COLUMNS_WITH_LAST_USE),
    "classify_columns": (jobs.run_classify_columns, report_sql.CLASSIFY_COLUMNS),
    "stale_columns": (jobs.run_stale_columns, report_sql.STALE_COLUMNS),
    "latest_stale_column": (jobs.run_latest_stale_column, report_sql.LATEST_STALE_COLUMN),
    "collapse_shards": (jobs.run_collapse_shards, report_sql.UNUSED_COLUMNS),
    "table_access_counts": (jobs.run_table_access_counts, operator_sql.TABLE_ACCESS_COUNTS),
    "approx_top_tables": (jobs.run_approx_top_tables, operator_sql.APPROX_TOP_TABLES),
    "unknown_referenced_tables": (jobs.run_unknown_referenced_tables,
                                  operator_sql.UNKNOWN_REFERENCED_TABLES),
    "job_log_quality": (jobs.run_job_log_quality, operator_sql.JOB_LOG_QUALITY),
    "lineage_closure": (jobs.run_lineage_closure, operator_sql.LINEAGE_CLOSURE),
    "unused_table_families": (jobs.run_unused_table_families, report_sql.UNUSED_TABLE_FAMILIES),
    "incremental_total_logs": (jobs.run_incremental_total_logs, report_sql.TOTAL_LOGS_WITH_DELTA),
    "streaming_total_logs": (jobs.run_streaming_total_logs, report_sql.TOTAL_LOGS),
    "streaming_table_last_access": (jobs.run_streaming_table_last_access,
                                    report_sql.LAST_ACCESS_GLOBAL),
    "streaming_used_columns": (jobs.run_streaming_used_columns, report_sql.USED_COLUMNS),
}


@pytest.mark.parametrize("name", sorted(CHECKED))
def test_job_matches_reference_sql(spark, sf001, duck001, name):
    run, sql = CHECKED[name]
    assert_same_rows(run(spark, sf001), duck001, sql)


@pytest.mark.parametrize("name", ["total_logs", "unused_tables", "unused_columns",
                                  "used_columns", "job_log_quality", "single_user_columns",
                                  "shard_retention", "idle_refresh_cost",
                                  "unused_table_families"])
def test_odd_tables(spark, data_root, name):
    from tests.conftest import duck_over
    run, sql = CHECKED[name]
    assert_same_rows(run(spark, f"{data_root}/odd"), duck_over(f"{data_root}/odd"), sql)


def test_report_keys_are_unique(spark, sf001):
    from pyspark.sql import functions as F
    keyed = {
        "unused_tables": ["project_id", "dataset_id", "table_id"],
        "used_columns": ["project_id", "dataset_id", "table_id", "column_name"],
        "unused_columns": ["table_name", "column_name"],
    }
    for name, key in keyed.items():
        df = CHECKED[name][0](spark, sf001)
        assert df.groupBy(*key).count().where(F.col("count") > 1).count() == 0, name


def test_single_user_columns_on_hand_built_jobs(spark):
    from datetime import date, datetime, timezone

    from idlescope import schemas
    from idlescope.plans.reports import single_user_columns
    from idlescope.sources.scans import scan_job_log

    # Made-up jobs: (job, account, day, query) on one table.
    def job(job_id, user, day, query):
        ref = {"project_id": "p", "dataset_id": "d", "table_id": "t"}
        return (job_id, "p", user, "QUERY", "SELECT", "DONE", "US", None,
                datetime(2024, 6, day, tzinfo=timezone.utc), None, None, None, None, None,
                None, query, [ref], None)
    log = spark.createDataFrame([
        job(1, "a@example.com", 1, "SELECT amount FROM p.d.t"),
        job(2, "a@example.com", 3, "SELECT amount, region FROM p.d.t"),
        job(3, "b@example.com", 2, "SELECT region FROM p.d.t"),
        job(4, None, 4, "SELECT amount FROM p.d.t"),
    ], schemas.JOB_LOG)
    got = {(r.table_id, r.column_name): (r.user_email, r.jobs, r.last_run_date)
           for r in single_user_columns(scan_job_log(log)).collect()}
    assert got == {("t", "amount"): ("a@example.com", 3, date(2024, 6, 4))}
