"""Follow-ups on the audit: how far to trust its findings, and what else the job log shows.

* ``audit_changes``: what changed between two runs of the idle-table audit.
* ``idle_label_backtest``: how many tables flagged in the past were used again.
* ``idle_storage_growth``: how idle tables grew since their last use.
* ``schedule_kept_tables``: tables that only scheduled jobs still read.
* ``partition_filter_gaps``: queries that read partitioned tables whole.
* ``repeated_queries``: queries that differ only in their values.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlescope import TABLE_KEY
from idlescope.functions.dates import as_date_literal, days_before, epoch_millis_date, utc_date
from idlescope.functions.labels import table_severity
from idlescope.functions.shapes import query_shape
from idlescope.operators.families import expand_wildcards
from idlescope.operators.tables import distinct_tables
from idlescope.plans.reports import names_per_text, query_key, total_logs_from_log, unused_tables
from idlescope.sources.jobs_table import latest_job_versions
from idlescope.sources.scans import DEFAULT_LOCATIONS, scan_job_log, scan_table_catalog


def audit_changes(job_log: DataFrame, table_catalog: DataFrame, earlier: date, later: date) -> DataFrame:
    """Tables that joined or left the idle-table report between two dates, or changed label.

    Each run sees the log rows exported by its date.
    """
    def report(as_of: date, label: str) -> DataFrame:
        exported = job_log.where(utc_date(F.col("export_time")) <= as_date_literal(as_of))
        rows = unused_tables(scan_table_catalog(table_catalog), total_logs_from_log(exported), as_of)
        return rows.select(*TABLE_KEY, F.col("severity_groups").alias(label),
                           F.col("monthly_cost").alias(f"{label}_cost"))

    before, after = F.col("label_before"), F.col("label_after")
    change = F.when(before.isNull(), "added").when(after.isNull(), "removed").otherwise("relabelled")
    return (report(earlier, "label_before").join(report(later, "label_after"), list(TABLE_KEY), "full")
            .where(~before.eqNullSafe(after))
            .select(*TABLE_KEY, change.alias("change"), before, after,
                    F.coalesce("label_after_cost", "label_before_cost").alias("monthly_cost")))


def idle_label_backtest(job_log: DataFrame, table_catalog: DataFrame, audit_dates: Sequence[date],
                        horizon_days: int = 30) -> DataFrame:
    """Per past audit date and label, the flagged tables and how many were used in the days after.

    One pass over the log finds, for every table and all dates at once, the
    last use before the date and whether one followed.
    """
    day = F.col("day")
    uses = (scan_job_log(job_log).where(F.col("query").isNotNull())
            .select(utc_date(F.col("start_time")).alias("day"), F.inline("referenced_tables")))
    around = []
    for i, as_of in enumerate(audit_dates):
        start = as_date_literal(as_of)
        later = (day >= start) & (day < F.date_add(start, horizon_days))
        around += [F.max(F.when(day < start, day)).alias(f"last_{i}"), F.max(F.when(later, True)).alias(f"used_{i}")]
    creation = epoch_millis_date(F.col("creation_time"))
    findings = F.array(*[
        F.struct(as_date_literal(as_of).alias("audit_date"),
                 table_severity(creation, F.col(f"last_{i}"), as_of).alias("severity_groups"),
                 F.col(f"used_{i}").alias("used"))
        for i, as_of in enumerate(audit_dates)])
    return (distinct_tables(table_catalog)
            .join(uses.groupBy(*TABLE_KEY).agg(*around), list(TABLE_KEY), "left")
            .select("size_bytes", F.inline(findings))
            .where(F.col("severity_groups").isNotNull())
            .groupBy("audit_date", "severity_groups").agg(
                F.count(F.lit(1)).alias("tables"),
                F.count("used").alias("used_again"),
                F.coalesce(F.sum(F.when(F.col("used"), F.col("size_bytes"))), F.lit(0)).alias("used_again_bytes")))


def idle_storage_growth(idle_tables: DataFrame, table_sizes: DataFrame, as_of: date) -> DataFrame:
    """Growth and storage cost of each idle table since its last use, from monthly snapshots.

    ``idle_tables`` is the unused_tables report. A table the log never names
    is followed from its first snapshot.
    """
    sizes = table_sizes.where(F.col("snapshot_date") <= as_date_literal(as_of)).select(
        *TABLE_KEY, "snapshot_date", "size_bytes").distinct()
    idle = idle_tables.select(*TABLE_KEY, "severity_groups", "last_modified_date")
    sized = F.when(F.col("size_bytes").isNotNull(), F.col("snapshot_date"))
    followed = (sizes.join(idle, list(TABLE_KEY))
                .where(F.col("snapshot_date") >= F.col("last_modified_date"))
                .groupBy(*TABLE_KEY).agg(
                    F.count(F.lit(1)).alias("snapshots"),
                    F.min_by("size_bytes", sized).alias("first_size_bytes"),
                    F.max_by("size_bytes", sized).alias("last_size_bytes"),
                    (F.sum("size_bytes") / 1e9 * 0.02).alias("idle_cost")))
    return idle.join(followed, list(TABLE_KEY), "left").select(
        *TABLE_KEY, "severity_groups", F.coalesce("snapshots", F.lit(0)).alias("snapshots"),
        "first_size_bytes", "last_size_bytes",
        (F.col("last_size_bytes") - F.col("first_size_bytes")).alias("growth_bytes"), "idle_cost")


def schedule_kept_tables(job_log: DataFrame, job_schedules: DataFrame, table_catalog: DataFrame, as_of: date,
                         locations: Sequence[str] | None = DEFAULT_LOCATIONS, recent_days: int = 90) -> DataFrame:
    """Catalog tables that scheduled jobs read lately and nobody else did.

    A wildcard reads every catalog table it matches. A job that reads the table
    it writes doesn't count for that table.
    """
    own, table = F.col("destination_table"), F.col("table_id")
    same_dataset = (own["project_id"] == F.col("project_id")) & (own["dataset_id"] == F.col("dataset_id"))
    catalog = table_catalog.select(*TABLE_KEY).distinct()
    read = job_log.where(F.col("query").isNotNull() & F.col("start_time").isNotNull())
    if locations is not None:
        read = read.where(F.col("location").isin(list(locations)))
    reads = (read.select("job_id", "destination_table", utc_date(F.col("start_time")).alias("day"), F.inline("referenced_tables"))
             .select("job_id", "day", *TABLE_KEY, F.when(same_dataset, own["table_id"]).alias("written")))
    schedules = job_schedules.groupBy("job_id").agg(F.max("schedule_id").alias("schedule_id"))

    def per_table(rows: DataFrame) -> DataFrame:
        named = rows.where(~table.endswith("*")).join(catalog, list(TABLE_KEY), "left_semi")
        return named.unionByName(expand_wildcards(rows, catalog)).where(~table.eqNullSafe(F.col("written")))

    ad_hoc = per_table(reads.join(schedules, "job_id", "left_anti")
                       .groupBy(*TABLE_KEY, "written").agg(F.max("day").alias("day")))
    last_ad_hoc = ad_hoc.groupBy(*TABLE_KEY).agg(F.max("day").alias("last_ad_hoc_date"))
    since = days_before(as_of, recent_days)
    scheduled = per_table(reads.where(F.col("day") >= since).join(schedules, "job_id")
                          .groupBy(*TABLE_KEY, "written", "schedule_id", "job_id").agg(F.max("day").alias("day")))
    # A job has one schedule, so jobs are counted per schedule and added up.
    kept = (scheduled.groupBy(*TABLE_KEY, "schedule_id", "job_id").agg(F.max("day").alias("day"))
            .groupBy(*TABLE_KEY, "schedule_id").agg(F.count(F.lit(1)).alias("jobs"), F.max("day").alias("day"))
            .groupBy(*TABLE_KEY).agg(F.count(F.lit(1)).alias("schedules"), F.sum("jobs").alias("jobs"),
                                     F.max("day").alias("last_scheduled_date")))
    return (kept.join(last_ad_hoc, list(TABLE_KEY), "left")
            .where(F.col("last_ad_hoc_date").isNull() | (F.col("last_ad_hoc_date") < since)))


def partition_filter_gaps(job_log: DataFrame, column_catalog: DataFrame) -> DataFrame:
    """Per partitioned table, the finished queries that read it without naming a partitioning column."""
    partitioned = (column_catalog.where(F.col("is_partitioning_column") == "YES")
                   .groupBy(F.col("table_catalog").alias("project_id"), F.col("table_schema").alias("dataset_id"),
                            F.col("table_name").alias("table_id"))
                   .agg(F.collect_set(F.lower("column_name")).alias("partitioned_by")))
    jobs = latest_job_versions(job_log).where(
        (F.col("state") == "DONE") & F.col("error_reason").isNull() & F.col("query").isNotNull())
    reads = (jobs.select(query_key(F.col("query")).alias("query_key"), "total_bytes_processed",
                         F.explode_outer(F.array_distinct("referenced_tables")).alias("t"))
             .select("query_key", "total_bytes_processed", "t.*")
             .join(partitioned, list(TABLE_KEY)))
    named = names_per_text(job_log, wanted=reads).select("query_key", F.transform("names", F.lower).alias("names"))
    unfiltered = ~F.arrays_overlap("names", "partitioned_by")
    return (reads.join(named, "query_key").select(*TABLE_KEY, "total_bytes_processed", unfiltered.alias("unfiltered"))
            .groupBy(*TABLE_KEY).agg(
                F.count(F.lit(1)).alias("jobs"),
                F.count(F.when(F.col("unfiltered"), 1)).alias("unfiltered_jobs"),
                F.coalesce(F.sum(F.when(F.col("unfiltered"), F.col("total_bytes_processed"))), F.lit(0))
                .alias("unfiltered_bytes")))


def repeated_queries(job_log: DataFrame) -> DataFrame:
    """Query shapes that at least two jobs ran, with their users, texts and bytes.

    Equal texts of one account are added up first, so each is reshaped once.
    """
    per_text = latest_job_versions(job_log).where(F.col("query").isNotNull()).groupBy("query", "user_email").agg(
        F.count(F.lit(1)).alias("jobs"), F.sum("total_bytes_processed").alias("bytes"),
        F.max(utc_date(F.col("start_time"))).alias("day"))
    shaped = per_text.select(query_shape(F.col("query")).alias("shape"), query_key(F.col("query")).alias("text"),
                             "user_email", "jobs", "bytes", "day")
    # Grouped by digest, as the distinct counts repeat the key of each row but not its text.
    # The length is compared after the grouping; a filter on the shape would compute every shape twice.
    return (shaped.groupBy(query_key(F.col("shape")).alias("key")).agg(
                F.any_value("shape").alias("shape"),
                F.sum("jobs").alias("jobs"), F.count_distinct("user_email").alias("users"),
                F.count_distinct("text").alias("texts"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes_processed"),
                F.max("day").alias("last_run_date"), F.max(F.length("shape")).alias("length"))
            .where((F.col("jobs") >= 2) & (F.col("length") > 0)).drop("key", "length"))
