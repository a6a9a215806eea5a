"""The four audit reports, and summaries built on them.

* ``total_logs``: the newest job that referenced each table, per job project.
* ``unused_tables``: idle catalog tables with a severity, size, cost and the
  last user.
* ``used_columns``: the last date each column was named, per table family.
* ``unused_columns``: catalog columns not named for over 90 days, or never.

The table and column reports are leads for review, not verdicts: only the
last query per job project and table is mined, ``SELECT *`` names nothing,
and column matching ignores project and dataset.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlescope import TABLE_KEY, schemas
from idlescope.functions.costs import validate_discount
from idlescope.functions.dates import utc_date
from idlescope.functions.mining import column_refs
from idlescope.functions.names import log_table_family
from idlescope.operators.access import last_access_global, per_project_winners
from idlescope.operators.columns import (
    attribute_columns,
    explode_names,
    newest_column_use,
    unused_columns_rows,
)
from idlescope.operators.tables import distinct_tables, tables_with_last_access, unused_tables_rows
from idlescope.sources.reports import conform
from idlescope.sources.scans import DEFAULT_LOCATIONS, scan_job_log


def total_logs(jobs: DataFrame) -> DataFrame:
    """Newest referencing job per job project and table, without the project.

    ``jobs`` is the jobs input (see ``scan_job_log``). Several job projects
    can give equal rows; all are kept.
    """
    return conform(per_project_winners(jobs), schemas.TOTAL_LOGS)


def total_logs_from_log(job_log: DataFrame,
                        locations: Sequence[str] | None = DEFAULT_LOCATIONS) -> DataFrame:
    return total_logs(scan_job_log(job_log, locations=locations))


def unused_tables(tables: DataFrame, total_logs_rows: DataFrame, as_of: date,
                  discount: float = 0.0) -> DataFrame:
    """Idle tables: never used after their creation day, absent from the log
    for 180 days, or last used 91 to 180 days ago."""
    discount = validate_discount(discount)
    with_access = tables_with_last_access(tables, last_access_global(total_logs_rows))
    return conform(unused_tables_rows(with_access, as_of, discount), schemas.UNUSED_TABLES)


def used_columns(total_logs_rows: DataFrame) -> DataFrame:
    """Last date each column was named, per project, dataset and table family."""
    return conform(newest_column_use(attribute_columns(total_logs_rows)), schemas.USED_COLUMNS)


def unused_columns(columns: DataFrame, used_columns_rows: DataFrame, as_of: date) -> DataFrame:
    """Catalog columns not named for over 90 days ('bet.3 and 6 m') or never
    matched ('more than 6'), per table with date shards merged."""
    return conform(unused_columns_rows(columns, used_columns_rows, as_of), schemas.UNUSED_COLUMNS)


def idle_cost_by_project(unused_tables_rows_df: DataFrame) -> DataFrame:
    """Idle tables, their size and cost, summed per project and severity."""
    return unused_tables_rows_df.groupBy("project_id", "severity_groups").agg(
        F.count(F.lit(1)).alias("tables"),
        F.sum("size_gb").alias("size_gb"),
        F.sum("monthly_cost").alias("monthly_cost"),
        F.sum("annual_cost").alias("annual_cost"),
    )


def idle_tables_by_owner(unused_tables_rows_df: DataFrame) -> DataFrame:
    """Idle tables per last user (null: no logged use), with their size and
    annual cost, so findings can be routed to the people who used them."""
    sev = F.col("severity_groups")
    return unused_tables_rows_df.groupBy(F.col("last_called_by").alias("owner")).agg(
        F.count(F.lit(1)).alias("tables"),
        F.count(F.when(sev == "never used", 1)).alias("never_used"),
        F.count(F.when(sev == "3 months unused", 1)).alias("three_months_unused"),
        F.count(F.when(sev == "6 months unused", 1)).alias("six_months_unused"),
        F.sum("size_gb").alias("size_gb"),
        F.sum("annual_cost").alias("annual_cost"),
    )


def dataset_idle_summary(tables: DataFrame, unused_tables_rows_df: DataFrame) -> DataFrame:
    """Per dataset: all catalog tables and bytes next to the idle ones, and the
    idle annual cost, to rank datasets for clean-up."""
    catalog = distinct_tables(tables).groupBy("project_id", "dataset_id").agg(
        F.count(F.lit(1)).alias("tables"), F.sum("size_bytes").alias("size_bytes"))
    idle = unused_tables_rows_df.groupBy("project_id", "dataset_id").agg(
        F.count(F.lit(1)).alias("idle_tables"),
        F.sum("size_gb").alias("idle_size_gb"),
        F.sum("annual_cost").alias("idle_annual_cost"))
    return catalog.join(idle, ["project_id", "dataset_id"], "left").select(
        "project_id", "dataset_id", "tables", "size_bytes",
        F.coalesce(F.col("idle_tables"), F.lit(0)).alias("idle_tables"),
        F.coalesce(F.col("idle_size_gb"), F.lit(0.0)).alias("idle_size_gb"),
        F.coalesce(F.col("idle_annual_cost"), F.lit(0.0)).alias("idle_annual_cost"),
    )


def unused_column_counts(unused_columns_rows_df: DataFrame) -> DataFrame:
    """Flagged columns per table family, split by severity."""
    sev = F.col("severity_group")
    return unused_columns_rows_df.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("columns"),
        F.count(F.when(sev == "more than 6", 1)).alias("more_than_6"),
        F.count(F.when(sev == "bet.3 and 6 m", 1)).alias("bet_3_and_6"),
    )


def query_key(query: F.Column) -> F.Column:
    """A 32-byte SHA-256 key of a query text, to join on instead of the text."""
    return F.unhex(F.sha2(query, 256))


def names_per_text(jobs: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """The column names of each distinct query text, under the text's key.

    Scheduled jobs repeat the same text many times. Texts are combined by
    digest before the shuffle and mined once after it. ``wanted`` (query_key)
    limits the mining to some texts.
    """
    texts = (jobs.where(F.col("query").isNotNull()).select(F.sha2("query", 256).alias("digest"), "query")
             .dropDuplicates(["digest"])
             # The key is made from the digest after the grouping, so that a join on it shuffles the
             # names anew. Spark splits the jobs of a very common text only if both sides do.
             .select(F.unhex("digest").alias("query_key"), "query"))
    if wanted is not None:
        texts = texts.join(wanted.select("query_key").distinct(), "query_key", "left_semi")
    return texts.select("query_key", column_refs(F.col("query")).alias("names"))


def credited_column_names(jobs: DataFrame) -> DataFrame:
    """Every (job row, table family, column name) a logged query credits.

    Job rows carry a key of their text, not the text, to the mined names.
    Each job's references are reduced to its distinct table families, so a
    job over 60 shards of one family is credited once.
    """
    families = F.array_distinct(F.transform(
        "referenced_tables",
        lambda r: F.struct(r["project_id"].alias("project_id"),
                           r["dataset_id"].alias("dataset_id"),
                           log_table_family(r["table_id"]).alias("table_id"))))
    with_text = jobs.where(F.col("query").isNotNull())
    credited = with_text.select(
        query_key(F.col("query")).alias("query_key"), "job_id", "user_email",
        utc_date(F.col("start_time")).alias("last_run_date"), families.alias("families"))
    return (
        credited.join(names_per_text(jobs), "query_key")
        # A plain explode would make Spark compute the families once more to filter on their size.
        .select("job_id", "user_email", "last_run_date", "names",
                F.explode_outer("families").alias("ref"))
        .where(F.col("ref").isNotNull())
        .select("job_id", "user_email", "last_run_date", "ref.*",
                explode_names(F.col("names")).alias("column_name"))
        .where(F.col("column_name").isNotNull())
    )


def used_columns_full_log(jobs: DataFrame) -> DataFrame:
    """Last date each column was named by any logged query, not only the last
    one per table, with the number of distinct jobs that named it."""
    return (
        credited_column_names(jobs)
        .groupBy("project_id", "dataset_id", "table_id", "column_name").agg(
            F.max("last_run_date").alias("last_run_date"),
            F.count_distinct("job_id").alias("jobs"))
        .select("dataset_id", "project_id", "table_id", "column_name", "last_run_date", "jobs")
    )


def single_user_columns(jobs: DataFrame) -> DataFrame:
    """Columns that only one account names anywhere in the log: the columns a
    single scheduled job or person keeps alive, with that account, its jobs
    and the last date it named the column."""
    # One account means the smallest and largest account agree (both ignore
    # nulls). Comparing them keeps count_distinct(job_id) the only distinct
    # aggregate, so Spark combines by (column, job) without doubling the rows
    # as a second distinct count would.
    per_column = credited_column_names(jobs).groupBy(
        "project_id", "dataset_id", "table_id", "column_name").agg(
        F.min("user_email").alias("first_user"),
        F.max("user_email").alias("user_email"),
        F.count_distinct("job_id").alias("jobs"),
        F.max("last_run_date").alias("last_run_date"))
    return per_column.where(F.col("first_user") == F.col("user_email")).select(
        "dataset_id", "project_id", "table_id", "column_name", "user_email", "jobs",
        "last_run_date")


__all__ = [
    "TABLE_KEY", "credited_column_names", "names_per_text", "dataset_idle_summary", "single_user_columns", "idle_cost_by_project", "idle_tables_by_owner", "total_logs", "total_logs_from_log",
    "unused_column_counts", "unused_columns", "unused_tables", "used_columns",
    "used_columns_full_log",
]
