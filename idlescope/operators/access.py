"""Who touched each table last: references, per-project and global winners.

The job log is exploded into one row per job and referenced table, then
reduced to the newest reference per (job project, table) and finally per
table. Both reductions are a ``row_number() == 1`` filter over a window,
which Spark plans as a partial top-1 inside each map task before the
shuffle and a final top-1 after it. A hot table referenced by a third of all
jobs therefore sends at most one row per map task across the network.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idlescope import TABLE_KEY
from idlescope.functions.dates import utc_date

PER_PROJECT_KEY = ("job_project", *TABLE_KEY)


def _top1(df: DataFrame, keys, order: list[Column], rank_col: str = "_rank") -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).where(F.col(rank_col) == 1)


def query_jobs(jobs: DataFrame) -> DataFrame:
    """Jobs that carry query text (empty text too), with their UTC run date."""
    return jobs.where(F.col("query").isNotNull()).select(
        "job_id", "job_project", "user_email", "job_type",
        utc_date(F.col("start_time")).alias("last_run_date"),
        "query", "referenced_tables",
    )


def _references(jobs: DataFrame) -> DataFrame:
    # One row per job and referenced table; a null or empty array gives none.
    return jobs.where(F.col("query").isNotNull()).select(
        "job_id", "job_project", "user_email", "job_type", "query", "start_time",
        utc_date(F.col("start_time")).alias("last_run_date"),
        F.inline("referenced_tables"),
    )


def table_references(jobs: DataFrame) -> DataFrame:
    """One row per job row and element of its referenced tables."""
    return _references(jobs).select(
        "job_id", "job_project", "user_email", "job_type", "query", "last_run_date",
        *TABLE_KEY)


def winner_order() -> list[Column]:
    """Newest first; a job without a start time ranks last; the larger job id
    breaks ties."""
    return [F.col("start_time").desc_nulls_last(), F.col("job_id").desc_nulls_last()]


def per_project_winners(jobs: DataFrame) -> DataFrame:
    """The newest referencing job per job project and table, with its
    ``start_time`` and ``job_id`` kept so later deltas can be merged in."""
    return _top1(_references(jobs), PER_PROJECT_KEY, winner_order()).select(
        "job_project", "user_email", "job_type", "last_run_date", *TABLE_KEY, "query",
        F.col("_rank").cast("long").alias("last_call"), "start_time", "job_id",
    )


def last_access_per_project(jobs: DataFrame) -> DataFrame:
    """The newest referencing job per job project and table, job project kept."""
    return per_project_winners(jobs).drop("start_time", "job_id")


def global_order() -> list[Column]:
    """Among per-project winners: latest date, then smallest user, query and
    job type, each with nulls last, strings in code-point order."""
    return [
        F.col("last_run_date").desc_nulls_last(),
        F.col("user_email").asc_nulls_last(),
        F.col("query").asc_nulls_last(),
        F.col("job_type").asc_nulls_last(),
    ]


def last_access_global(total_logs: DataFrame) -> DataFrame:
    """The newest access of every referenced table across job projects."""
    return _top1(total_logs, TABLE_KEY, global_order()).select(
        *TABLE_KEY, "last_run_date", "user_email", "job_type", "query")
