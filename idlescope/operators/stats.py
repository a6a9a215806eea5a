"""Usage statistics over the raw job log.

These read every reference of every job row, whatever its type, state or
region, and reduce it per table key with hash aggregates that combine map-side
first, so a hot table costs one partial row per map task before the shuffle.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlescope import TABLE_KEY
from idlescope.functions.dates import age_days, utc_date
from idlescope.operators.tables import distinct_tables

# Accuracy of the quantile sketch: rank error at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def all_references(job_log: DataFrame) -> DataFrame:
    """One row per job row and element of referenced_tables, no filter."""
    return job_log.select("job_id", "user_email", utc_date(F.col("start_time")).alias("run_date"),
                          F.inline("referenced_tables"))


def table_access_counts(job_log: DataFrame) -> DataFrame:
    """Distinct jobs and users, first and last run date, per referenced table."""
    return all_references(job_log).groupBy(*TABLE_KEY).agg(
        F.count_distinct("job_id").alias("jobs"),
        F.count_distinct("user_email").alias("users"),
        F.min("run_date").alias("first_run_date"),
        F.max("run_date").alias("last_run_date"),
    )


def approx_distinct_users_per_table(job_log: DataFrame) -> DataFrame:
    """Distinct users per referenced table, exactly: most tables have few, and
    a sketch for each would be larger than its list of users."""
    return all_references(job_log).groupBy(*TABLE_KEY).agg(
        F.count_distinct("user_email").cast("double").alias("users"))


def unknown_referenced_tables(job_log: DataFrame, table_catalog: DataFrame) -> DataFrame:
    """Referenced table keys absent from the catalog (dropped tables,
    wildcards, typos), with distinct jobs and last run date.

    The log side is reduced per key before the anti join, so the join sees
    one row per referenced key rather than one per reference.
    """
    per_key = all_references(job_log).groupBy(*TABLE_KEY).agg(
        F.count_distinct("job_id").alias("jobs"),
        F.max("run_date").alias("last_run_date"))
    known = table_catalog.select(*TABLE_KEY).distinct()
    return per_key.join(known, list(TABLE_KEY), "left_anti").select(
        *TABLE_KEY, "jobs", "last_run_date")


def approx_top_tables(job_log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Tables with at least ``min_share`` of all references, with their share.

    Reference counts per table are exact (a hash aggregate); the total is a
    scalar subquery, so no row is joined against a one-row side.
    """
    refs = job_log.select(F.inline("referenced_tables"))
    counts = refs.groupBy(*TABLE_KEY).agg(F.count(F.lit(1)).alias("refs"))
    total = refs.select(F.count(F.lit(1))).scalar()
    share = F.col("refs") / total
    return counts.select(*TABLE_KEY, share.alias("share")).where(F.col("share") >= min_share)


def approx_idle_age_quantiles(table_catalog: DataFrame, last_access: DataFrame, as_of: date,
                              accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of idle days per project, over
    catalog tables with a known last run (a quantile sketch per project)."""
    keys = distinct_tables(table_catalog).select(*TABLE_KEY)
    idle = (keys.join(last_access.select(*TABLE_KEY, "last_run_date"), list(TABLE_KEY))
            .where(F.col("last_run_date").isNotNull())
            .select("project_id", age_days(as_of, F.col("last_run_date")).alias("idle")))
    quantiles = F.percentile_approx("idle", [0.5, 0.9], accuracy)
    return idle.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("tables"), quantiles.alias("q")
    ).select("project_id", "tables",
             F.col("q")[0].cast("int").alias("p50_idle_days"),
             F.col("q")[1].cast("int").alias("p90_idle_days"))
