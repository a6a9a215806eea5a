"""Monitoring the raw job log for the kinds of dirt the audit tolerates.

Each check counts job-log rows and distinct jobs. Every row is first reduced,
where it is read, to its identity (job_id, export_time) and one boolean per
check; only these small rows are shuffled, never the query text. Rows that
share job_id and export_time are copies of one export, so grouping on those
two columns gives each distinct row with its number of copies, which is
where exact repeats show up. They are summed per job, and then over all jobs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlescope import TABLE_KEY

CHECKS = (
    "repeated_row",
    "superseded_export",
    "no_start_time",
    "query_job_without_text",
    "no_references",
    "reference_not_in_catalog",
    "late_export",
    "failed_job",
)

ROW_CHECKS = (
    "no_start_time",
    "query_job_without_text",
    "no_references",
    "reference_not_in_catalog",
    "late_export",
    "failed_job",
)

LATE_EXPORT_SECONDS = 24 * 3600
# Empty, or only white space (ASCII or Unicode separators).
BLANK_TEXT = r"^[\s\p{Z}]*$"
# References to one table are spread over this many join keys.
SPREAD = 32


def _rows_with_unknown_tables(job_log: DataFrame, table_catalog: DataFrame) -> DataFrame:
    """Identities of job-log rows that name a table the catalog lacks.

    The names are looked up once each. A table that most jobs name would send
    all its references to one task, so a part of the job's hash joins the key.
    """
    named = job_log.select("job_id", "export_time", F.inline("referenced_tables"))
    known = table_catalog.select(*TABLE_KEY).distinct()
    unknown = (named.select(*TABLE_KEY).distinct().join(known, list(TABLE_KEY), "left_anti")
               .na.fill("")
               .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))))
    part = F.pmod(F.xxhash64("job_id"), F.lit(SPREAD)).cast("int")
    return (named.na.fill("", list(TABLE_KEY)).withColumn("part", part)
            .join(unknown, [*TABLE_KEY, "part"], "left_semi")
            .select("job_id", "export_time", F.lit(0).alias("copies"),
                    F.lit(True).alias("reference_not_in_catalog")))


def job_log_quality(job_log: DataFrame, table_catalog: DataFrame) -> DataFrame:
    text = F.col("query")
    refs = F.col("referenced_tables")
    late_micros = F.unix_micros("export_time") - F.unix_micros("end_time")
    rows = job_log.select(
        "job_id", "export_time", F.lit(1).alias("copies"),
        F.col("start_time").isNull().alias("no_start_time"),
        ((F.col("job_type") == "QUERY")
         & (text.isNull() | text.rlike(BLANK_TEXT))).alias("query_job_without_text"),
        (text.isNotNull() & (refs.isNull() | (F.size(refs) == 0))).alias("no_references"),
        (F.col("end_time").isNotNull()
         & (late_micros > LATE_EXPORT_SECONDS * 1_000_000)).alias("late_export"),
        F.col("error_reason").isNotNull().alias("failed_job"),
    )
    marks = (rows.unionByName(_rows_with_unknown_tables(job_log, table_catalog),
                              allowMissingColumns=True)
             .groupBy("job_id", "export_time")
             .agg(F.sum("copies").alias("copies"), *[F.max(c).alias(c) for c in ROW_CHECKS]))

    copies = F.col("copies")
    dated = F.when(F.col("export_time").isNotNull(), copies)
    per_job = marks.groupBy("job_id").agg(
        F.sum(copies - 1).alias("repeated_row"),
        (F.sum(dated) - F.max_by("copies", "export_time")).alias("superseded_export"),
        *[F.sum(F.when(F.col(c), copies)).alias(c) for c in ROW_CHECKS])
    totals = per_job.agg(*[
        F.struct(F.lit(c).alias("check"),
                 F.coalesce(F.sum(c), F.lit(0)).cast("long").alias("rows"),
                 F.count(F.when(F.col(c) > 0, F.col("job_id"))).alias("jobs")).alias(c)
        for c in CHECKS])
    return totals.select(F.inline(F.array(*CHECKS)))
