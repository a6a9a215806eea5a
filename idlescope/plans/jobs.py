"""Runnable jobs: each reads the audit inputs from a folder and returns a result.

Every function takes ``(spark, base_dir)`` and uses the library's defaults:
the region list ``['US']``, no discount, and an audit date of the day after
the newest job start in the log. Jobs that store tables write them to a fresh
folder under the session's checkpoint directory and return what they read
back.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idlescope import TABLE_KEY, schemas
from idlescope.functions import (
    age_cutoffs,
    age_days,
    annual_cost,
    epoch_millis_date,
    last_run_or_sentinel,
    log_table_family,
    monthly_cost,
    size_gb,
    strip_date_suffix,
    table_type_label,
    utc_date,
)
from idlescope.operators import access, column_owners, columns, copied_tables, families, forecast, lineage, quality, stats, tables
from idlescope.operators.read_together import read_together
from idlescope.operators.user_sketches import UserSketches
from idlescope.plans import audit, costs, incremental, reports, reviews, workload
from idlescope.plans.inputs import AuditInputs
from idlescope.plans.params import audit_date
from idlescope.session import new_work_dir
from idlescope.sources import ingest, jobs_table, scans
from idlescope.sources.reports import conform, read_report, write_report
from idlescope.streaming import access_stream, idle_alerts


def _jobs(inputs: AuditInputs) -> DataFrame:
    return scans.scan_job_log(inputs.job_log)


def _total_logs(inputs: AuditInputs) -> DataFrame:
    return reports.total_logs(_jobs(inputs))


def _used_columns(inputs: AuditInputs) -> DataFrame:
    return reports.used_columns(_total_logs(inputs))


def _with_access(inputs: AuditInputs) -> DataFrame:
    return tables.tables_with_last_access(
        scans.scan_table_catalog(inputs.table_catalog),
        access.last_access_global(_total_logs(inputs)))


def _classified_columns(inputs: AuditInputs) -> DataFrame:
    paired = columns.columns_with_last_use(
        scans.scan_column_catalog(inputs.column_catalog), _used_columns(inputs))
    return columns.classify_columns(paired, audit_date(inputs.job_log))


# Reports -------------------------------------------------------------------

def run_total_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """total_logs, written as a report and read back."""
    inputs = AuditInputs(spark, base_dir)
    target = new_work_dir(spark, "total_logs")
    write_report(_total_logs(inputs), target, schemas.TOTAL_LOGS)
    return read_report(spark, target, schemas.TOTAL_LOGS)


def run_unused_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = AuditInputs(spark, base_dir)
    result = reports.unused_tables(scans.scan_table_catalog(inputs.table_catalog),
                                   _total_logs(inputs), audit_date(inputs.job_log), 0.0)
    target = new_work_dir(spark, "unused_tables")
    write_report(result, target, schemas.UNUSED_TABLES)
    return read_report(spark, target, schemas.UNUSED_TABLES)


def run_used_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = AuditInputs(spark, base_dir)
    target = new_work_dir(spark, "used_columns")
    write_report(_used_columns(inputs), target, schemas.USED_COLUMNS)
    return read_report(spark, target, schemas.USED_COLUMNS)


def run_unused_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """used_columns is stored first and the column report reads it back."""
    inputs = AuditInputs(spark, base_dir)
    work = new_work_dir(spark, "unused_columns")
    write_report(_used_columns(inputs), f"{work}/used_columns", schemas.USED_COLUMNS)
    stored_used = read_report(spark, f"{work}/used_columns", schemas.USED_COLUMNS)
    result = reports.unused_columns(scans.scan_column_catalog(inputs.column_catalog),
                                    stored_used, audit_date(inputs.job_log))
    write_report(result, f"{work}/unused_columns", schemas.UNUSED_COLUMNS)
    return read_report(spark, f"{work}/unused_columns", schemas.UNUSED_COLUMNS)


def run_usage_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both checks into a fresh output folder; one row per report written."""
    inputs = AuditInputs(spark, base_dir)
    return audit.usage_audit(spark, inputs.job_log, inputs.table_catalog,
                             inputs.column_catalog, new_work_dir(spark, "usage_audit"),
                             checks=("unused_tables", "unused_columns"))


def run_idle_cost_by_project(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = AuditInputs(spark, base_dir)
    idle = reports.unused_tables(scans.scan_table_catalog(inputs.table_catalog),
                                 _total_logs(inputs), audit_date(inputs.job_log), 0.0)
    return reports.idle_cost_by_project(idle)


def _idle_tables(inputs: AuditInputs) -> DataFrame:
    return reports.unused_tables(scans.scan_table_catalog(inputs.table_catalog),
                                 _total_logs(inputs), audit_date(inputs.job_log), 0.0)


def run_idle_tables_by_owner(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.idle_tables_by_owner(_idle_tables(AuditInputs(spark, base_dir)))


def run_dataset_idle_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = AuditInputs(spark, base_dir)
    return reports.dataset_idle_summary(scans.scan_table_catalog(inputs.table_catalog),
                                        _idle_tables(inputs))


def run_single_user_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.single_user_columns(_jobs(AuditInputs(spark, base_dir)))


def run_shard_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = AuditInputs(spark, base_dir)
    return families.shard_retention(inputs.table_catalog, inputs.job_log)


def run_unused_column_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = AuditInputs(spark, base_dir)
    idle = reports.unused_columns(scans.scan_column_catalog(inputs.column_catalog),
                                  _used_columns(inputs), audit_date(inputs.job_log))
    return reports.unused_column_counts(idle)


def run_used_columns_full_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.used_columns_full_log(_jobs(AuditInputs(spark, base_dir)))


# Sources and sinks -----------------------------------------------------------

def run_scan_job_log(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = AuditInputs(spark, base_dir)
    return scans.scan_job_log(inputs.job_log, inputs.projects)


def run_scan_table_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return scans.scan_table_catalog(AuditInputs(spark, base_dir).table_catalog)


def run_scan_column_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return scans.scan_column_catalog(AuditInputs(spark, base_dir).column_catalog)


def run_list_datasets(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = AuditInputs(spark, base_dir)
    return scans.list_datasets(inputs.datasets, inputs.projects)


def run_union_scopes(spark: SparkSession, base_dir: str) -> DataFrame:
    """One scan per known project, stacked by column name."""
    inputs = AuditInputs(spark, base_dir)
    project_ids = [r.project_id for r in
                   inputs.projects.select("project_id").distinct().orderBy("project_id").collect()]
    return scans.scan_job_log_per_project(inputs.job_log, project_ids)


def run_write_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """total_logs written twice to one target; the second write replaces the first."""
    inputs = AuditInputs(spark, base_dir)
    target = new_work_dir(spark, "report")
    rows = _total_logs(inputs)
    write_report(rows, target, schemas.TOTAL_LOGS)
    write_report(rows, target, schemas.TOTAL_LOGS)
    return read_report(spark, target, schemas.TOTAL_LOGS)


def run_read_report(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = AuditInputs(spark, base_dir)
    work = new_work_dir(spark, "reports")
    write_report(_total_logs(inputs), audit.report_path(work, "total_logs"), schemas.TOTAL_LOGS)
    return read_report(spark, audit.report_path(work, "total_logs"), schemas.TOTAL_LOGS)


def _store_ingested(spark: SparkSession, loaded: ingest.Ingested, name: str,
                    partition_by: list[str] | None = None) -> DataFrame:
    work = new_work_dir(spark, name)
    write_report(loaded.quarantine, f"{work}/quarantine")
    write_report(loaded.clean, f"{work}/clean", partition_by=partition_by)
    stored = spark.read.schema(loaded.clean.schema).parquet(f"{work}/clean")
    return stored.select(*loaded.clean.columns)


def run_ingest_job_log(spark: SparkSession, base_dir: str) -> DataFrame:
    loaded = ingest.ingest_job_log(AuditInputs(spark, base_dir).job_log)
    return _store_ingested(spark, loaded, "jobs", partition_by=["run_date"])


def run_ingest_table_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    loaded = ingest.ingest_table_catalog(AuditInputs(spark, base_dir).table_catalog)
    return _store_ingested(spark, loaded, "table_catalog")


def run_ingest_column_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    loaded = ingest.ingest_column_catalog(AuditInputs(spark, base_dir).column_catalog)
    return _store_ingested(spark, loaded, "column_catalog")


def run_latest_job_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs_table.latest_job_versions(AuditInputs(spark, base_dir).job_log)


def run_merge_job_log_delta(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the job table from job_log, store it, merge the delta, store the result."""
    inputs = AuditInputs(spark, base_dir)
    work = new_work_dir(spark, "job_table")
    write_report(jobs_table.latest_job_versions(inputs.job_log), f"{work}/v0", schemas.JOB_LOG)
    current = read_report(spark, f"{work}/v0", schemas.JOB_LOG)
    merged = jobs_table.merge_job_log_delta(current, inputs.job_log_delta)
    write_report(merged, f"{work}/v1", schemas.JOB_LOG)
    return read_report(spark, f"{work}/v1", schemas.JOB_LOG)


# Steps of the reports --------------------------------------------------------

def run_query_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    return access.query_jobs(AuditInputs(spark, base_dir).job_log)


def run_table_references(spark: SparkSession, base_dir: str) -> DataFrame:
    return access.table_references(AuditInputs(spark, base_dir).job_log)


def run_last_access_per_project(spark: SparkSession, base_dir: str) -> DataFrame:
    return access.last_access_per_project(_jobs(AuditInputs(spark, base_dir)))


def run_last_access_global(spark: SparkSession, base_dir: str) -> DataFrame:
    return access.last_access_global(_total_logs(AuditInputs(spark, base_dir)))


def run_tables_with_last_access(spark: SparkSession, base_dir: str) -> DataFrame:
    return _with_access(AuditInputs(spark, base_dir))


def run_classify_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = AuditInputs(spark, base_dir)
    return tables.classify_tables(_with_access(inputs), audit_date(inputs.job_log))


def run_flagged_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = AuditInputs(spark, base_dir)
    return tables.flagged_tables(
        tables.classify_tables(_with_access(inputs), audit_date(inputs.job_log)))


def run_table_storage(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.table_storage(AuditInputs(spark, base_dir).table_catalog)


def run_conform_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """total_logs as first produced (row-number rank as int), given report types."""
    raw = access.per_project_winners(_jobs(AuditInputs(spark, base_dir))).withColumn(
        "last_call", F.col("last_call").cast("int"))
    return conform(raw, schemas.TOTAL_LOGS)


def _per_table(spark: SparkSession, base_dir: str, *cols) -> DataFrame:
    distinct = tables.distinct_tables(AuditInputs(spark, base_dir).table_catalog)
    return distinct.select(*TABLE_KEY, *cols)


def run_qualified_name(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.qualified_names(AuditInputs(spark, base_dir).table_catalog)


def run_creation_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return _per_table(spark, base_dir, "creation_time",
                      epoch_millis_date(F.col("creation_time")).alias("creation_date"))


def run_table_type_label(spark: SparkSession, base_dir: str) -> DataFrame:
    return _per_table(spark, base_dir, "type", table_type_label(F.col("type")).alias("type_label"))


def run_size_gb(spark: SparkSession, base_dir: str) -> DataFrame:
    return _per_table(spark, base_dir, "size_bytes", size_gb(F.col("size_bytes")).alias("size_gb"))


def run_monthly_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    return _per_table(spark, base_dir, "size_bytes",
                      monthly_cost(F.col("size_bytes")).alias("monthly_cost"))


def run_annual_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    return _per_table(spark, base_dir, "size_bytes",
                      annual_cost(F.col("size_bytes"), 0.0).alias("annual_cost"))


def run_last_run_or_sentinel(spark: SparkSession, base_dir: str) -> DataFrame:
    return _with_access(AuditInputs(spark, base_dir)).select(
        *TABLE_KEY, last_run_or_sentinel(F.col("last_run_date")).alias("last_modified_date"))


def run_age_cutoffs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every catalog table's creation and last-run ages next to the audit
    date's 30, 90 and 180-day cutoffs."""
    inputs = AuditInputs(spark, base_dir)
    as_of = audit_date(inputs.job_log)
    cutoffs = age_cutoffs(as_of)
    creation = epoch_millis_date(F.col("creation_time"))
    return _with_access(inputs).select(
        *TABLE_KEY,
        F.lit(as_of).alias("as_of"),
        *[cutoffs[n].alias(f"cutoff_{n}") for n in sorted(cutoffs)],
        creation.alias("creation_date"),
        age_days(as_of, creation).alias("creation_age_days"),
        "last_run_date",
        age_days(as_of, F.col("last_run_date")).alias("last_run_age_days"),
    )


def run_run_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return AuditInputs(spark, base_dir).job_log.select(
        "job_id", "export_time", "start_time", utc_date(F.col("start_time")).alias("run_date"))


def run_log_table_family(spark: SparkSession, base_dir: str) -> DataFrame:
    refs = AuditInputs(spark, base_dir).job_log.select(F.inline("referenced_tables"))
    return refs.select("table_id").distinct().select(
        "table_id", log_table_family(F.col("table_id")).alias("family"))


def run_strip_date_suffix(spark: SparkSession, base_dir: str) -> DataFrame:
    names = AuditInputs(spark, base_dir).column_catalog.select("table_name").distinct()
    return names.select("table_name", strip_date_suffix(F.col("table_name")).alias("family"))


def run_mine_column_refs(spark: SparkSession, base_dir: str) -> DataFrame:
    return columns.mine_column_refs(AuditInputs(spark, base_dir).job_log)


def run_attribute_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return columns.attribute_columns(_total_logs(AuditInputs(spark, base_dir)))


def run_newest_column_use(spark: SparkSession, base_dir: str) -> DataFrame:
    return columns.newest_column_use(
        columns.attribute_columns(_total_logs(AuditInputs(spark, base_dir))))


def run_column_last_use(spark: SparkSession, base_dir: str) -> DataFrame:
    return columns.column_last_use(_used_columns(AuditInputs(spark, base_dir)))


def run_distinct_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return columns.distinct_columns(AuditInputs(spark, base_dir).column_catalog)


def run_columns_with_last_use(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = AuditInputs(spark, base_dir)
    return columns.columns_with_last_use(scans.scan_column_catalog(inputs.column_catalog),
                                         _used_columns(inputs))


def run_classify_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return _classified_columns(AuditInputs(spark, base_dir))


def run_stale_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return columns.stale_columns(_classified_columns(AuditInputs(spark, base_dir)))


def run_latest_stale_column(spark: SparkSession, base_dir: str) -> DataFrame:
    return columns.latest_stale_column(
        columns.stale_columns(_classified_columns(AuditInputs(spark, base_dir))))


def run_collapse_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The row-by-row column chain, ending in the shard collapse."""
    return columns.collapse_shards(columns.latest_stale_column(
        columns.stale_columns(_classified_columns(AuditInputs(spark, base_dir)))))


# Usage statistics, lineage and forecasts -----------------------------------

def run_table_access_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.table_access_counts(AuditInputs(spark, base_dir).job_log)


def run_approx_distinct_users_per_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.approx_distinct_users_per_table(AuditInputs(spark, base_dir).job_log)


def run_approx_top_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.approx_top_tables(AuditInputs(spark, base_dir).job_log)


def run_approx_idle_age_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = AuditInputs(spark, base_dir)
    return stats.approx_idle_age_quantiles(
        inputs.table_catalog, access.last_access_global(_total_logs(inputs)),
        audit_date(inputs.job_log))


def run_unknown_referenced_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = AuditInputs(spark, base_dir)
    return stats.unknown_referenced_tables(inputs.job_log, inputs.table_catalog)


def run_job_log_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = AuditInputs(spark, base_dir)
    return quality.job_log_quality(inputs.job_log, inputs.table_catalog)


def run_lineage_closure(spark: SparkSession, base_dir: str) -> DataFrame:
    return lineage.lineage_closure(AuditInputs(spark, base_dir).job_log)


def run_idle_through_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = AuditInputs(spark, base_dir)
    return lineage.idle_through_lineage(inputs.job_log, inputs.table_catalog,
                                        audit_date(inputs.job_log))


def run_idle_refresh_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = AuditInputs(spark, base_dir)
    return lineage.idle_refresh_cost(inputs.job_log, inputs.table_catalog,
                                     audit_date(inputs.job_log))


def run_unused_table_families(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = AuditInputs(spark, base_dir)
    return families.unused_table_families(inputs.table_catalog, _total_logs(inputs),
                                          audit_date(inputs.job_log))


def run_idle_table_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = AuditInputs(spark, base_dir)
    return forecast.idle_table_forecast(inputs.job_log, inputs.table_catalog,
                                        audit_date(inputs.job_log))


# Follow-ups on the audit --------------------------------------------------------

def run_dataset_scoped_audit(spark: SparkSession, base_dir: str, location: str = "US") -> DataFrame:
    """Both reports for the datasets stored in one location; returns the column report."""
    inputs = AuditInputs(spark, base_dir)
    chosen = inputs.datasets.where(F.col("location") == location).select(
        F.col("catalog_name").alias("project_id"), F.col("schema_name").alias("dataset_id"))
    target = new_work_dir(spark, "dataset_scoped_audit")
    audit.usage_audit(spark, inputs.job_log, inputs.table_catalog, inputs.column_catalog, target, datasets=chosen)
    return read_report(spark, audit.report_path(target, "unused_columns"), schemas.UNUSED_COLUMNS)


def run_audit_changes(spark: SparkSession, base_dir: str, earlier: date = date(2024, 6, 1),
                      later: date = date(2024, 7, 1)) -> DataFrame:
    inputs = AuditInputs(spark, base_dir)
    return reviews.audit_changes(inputs.job_log.unionByName(inputs.job_log_delta), inputs.table_catalog,
                                 earlier, later)


def run_idle_label_backtest(spark: SparkSession, base_dir: str,
                            audit_dates: Sequence[date] = tuple(date(2024, m, 1) for m in range(2, 7))) -> DataFrame:
    inputs = AuditInputs(spark, base_dir)
    return reviews.idle_label_backtest(inputs.job_log, inputs.table_catalog, audit_dates)


def run_idle_storage_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = AuditInputs(spark, base_dir)
    return reviews.idle_storage_growth(_idle_tables(inputs), inputs.table_sizes, audit_date(inputs.job_log))


def run_schedule_kept_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = AuditInputs(spark, base_dir)
    return reviews.schedule_kept_tables(inputs.job_log, inputs.job_schedules, inputs.table_catalog,
                                        audit_date(inputs.job_log))


def run_partition_filter_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = AuditInputs(spark, base_dir)
    return reviews.partition_filter_gaps(inputs.job_log, inputs.column_catalog)


def run_repeated_queries(spark: SparkSession, base_dir: str) -> DataFrame:
    return reviews.repeated_queries(AuditInputs(spark, base_dir).job_log)


# What the job log shows about the work ------------------------------------------

def run_scan_share(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = AuditInputs(spark, base_dir)
    return workload.scan_share(inputs.job_log, inputs.table_sizes)


def run_peak_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return workload.peak_load(AuditInputs(spark, base_dir).job_log)


def run_work_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = AuditInputs(spark, base_dir)
    return workload.work_sessions(inputs.job_log, inputs.job_schedules)


def run_usage_breaks(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = AuditInputs(spark, base_dir)
    return workload.usage_breaks(inputs.job_log, audit_date(inputs.job_log))


def run_read_together(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_together(AuditInputs(spark, base_dir).job_log)


MONTHS_AND_HALF_YEAR = (
    *((date(2024, m, 1), date(2024, m + 1, 1) - timedelta(days=1)) for m in range(1, 7)), (date(2024, 1, 1), date(2024, 6, 30)))


def run_users_in_any_period(spark: SparkSession, base_dir: str,
                            periods: Sequence[tuple[date, date]] = MONTHS_AND_HALF_YEAR) -> DataFrame:
    sketches = UserSketches(spark, f"{new_work_dir(spark, 'users')}/sketches")
    sketches.add(AuditInputs(spark, base_dir).job_log)
    return sketches.users_in(periods)


# Columns and copies ---------------------------------------------------------------

def run_column_owners(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = AuditInputs(spark, base_dir)
    return column_owners.column_owners(inputs.job_log, inputs.column_catalog)


def run_copied_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = AuditInputs(spark, base_dir)
    return copied_tables.copied_tables(inputs.table_catalog, inputs.column_catalog)


# Storage costs --------------------------------------------------------------------

def run_idle_column_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = AuditInputs(spark, base_dir)
    return costs.idle_column_cost(run_unused_columns(spark, base_dir), inputs.column_catalog, inputs.table_catalog)


def run_storage_bill_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return costs.storage_bill_changes(AuditInputs(spark, base_dir).table_sizes)


# Incremental and streaming maintenance ---------------------------------------

def run_incremental_total_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """total_logs over job_log is stored, then brought up to date with the
    delta, whose own winners are added to the stored ones."""
    inputs = AuditInputs(spark, base_dir)
    work = new_work_dir(spark, "total_logs_state")
    state = incremental.WinnersState(spark, f"{work}/state")
    state.apply(incremental.total_logs_state(inputs.job_log))
    state.apply(incremental.total_logs_state(inputs.job_log_delta))
    write_report(incremental.total_logs_from_state(state.winners()), f"{work}/total_logs",
                 schemas.TOTAL_LOGS)
    return read_report(spark, f"{work}/total_logs", schemas.TOTAL_LOGS)


def _log_files(spark: SparkSession, base_dir: str) -> dict[str, str]:
    """Where to stream the job log from. Spark streams folders: the log's own one, or the one that holds it as a single file."""
    log = AuditInputs(spark, base_dir)
    if any(file.endswith("/job_log.parquet") for file in log.job_log.inputFiles()[:1]):
        return {"source_path": base_dir, "file_glob": "job_log.parquet"}
    return {"source_path": log.path("job_log")}


def _run_access_stream(spark: SparkSession, base_dir: str) -> str:
    root = new_work_dir(spark, "access_stream")
    access_stream.start_access_stream(spark, state_root=root, **_log_files(spark, base_dir)).awaitTermination()
    return root


def run_idle_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    root = new_work_dir(spark, "idle_alerts")
    idle_alerts.start_use_stream(spark, state_root=root, **_log_files(spark, base_dir)).awaitTermination()
    return idle_alerts.idle_alerts(idle_alerts.days_of_use(spark, root), audit_date(AuditInputs(spark, base_dir).job_log))


def run_streaming_total_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    return access_stream.maintained_total_logs(spark, _run_access_stream(spark, base_dir))


def run_streaming_table_last_access(spark: SparkSession, base_dir: str) -> DataFrame:
    return access_stream.maintained_last_access(spark, _run_access_stream(spark, base_dir))


def run_streaming_used_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return access_stream.maintained_used_columns(spark, _run_access_stream(spark, base_dir))
