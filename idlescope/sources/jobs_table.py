"""The job table: one row per job, its newest export.

The job log is exported repeatedly, so one job shows up as ``PENDING``,
``RUNNING`` and ``DONE`` rows, and as exact repeats. The job table keeps the
newest export of each job, and a later delta export is merged in as an
upsert on ``job_id``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _newest_per_job(df: DataFrame, *tie_breaks) -> DataFrame:
    order = Window.partitionBy("job_id").orderBy(F.col("export_time").desc_nulls_last(),
                                                 *tie_breaks)
    return (df.withColumn("_pick", F.row_number().over(order))
            .where(F.col("_pick") == 1).drop("_pick"))


def latest_job_versions(job_log: DataFrame) -> DataFrame:
    """One row per job_id: the row with the greatest export_time.

    Rows sharing job_id and export_time are identical, so the pick is fixed.
    The filter on the row number lets Spark keep only the newest row per job
    within each map task before the shuffle.
    """
    return _newest_per_job(job_log.where(F.col("job_id").isNotNull()))


def merge_job_log_delta(jobs: DataFrame, delta: DataFrame) -> DataFrame:
    """Upsert a delta export into a job table (one row per job_id).

    For each job the result holds its newest export across both; at equal
    export_time the delta row wins. Jobs the delta does not mention pass
    through untouched: only the target rows of jobs in the delta take part in
    the per-job ranking, so when the delta is small Spark can filter the
    target against it without shuffling the target. Merging the same delta
    again, or in pieces in any order, gives the same table.
    """
    columns = jobs.columns
    delta = delta.where(F.col("job_id").isNotNull()).select(*columns)
    delta_ids = delta.select("job_id").distinct()
    untouched = jobs.join(delta_ids, "job_id", "left_anti").select(*columns)
    touched = jobs.join(delta_ids, "job_id", "left_semi").withColumn("_from_delta", F.lit(1))
    candidates = touched.unionByName(delta.withColumn("_from_delta", F.lit(2)))
    merged = _newest_per_job(candidates, F.col("_from_delta").desc()).select(*columns)
    return untouched.unionByName(merged)
