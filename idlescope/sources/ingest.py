"""Loading raw exports into clean tables, with quarantine.

Each loader validates rows against the rules of its table, sends failing rows
to a quarantine output with the reasons, keeps one copy of exact repeats and
adds the derived columns later stages use. Nothing is trimmed or case-folded:
names are data.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idlescope.functions.dates import epoch_millis_date, utc_date
from idlescope.functions.names import qualified_name, strip_date_suffix

JOB_STATES = ("DONE", "RUNNING", "PENDING")


@dataclass(frozen=True)
class Ingested:
    """Clean rows and the rejected ones with a ``reason`` column."""

    clean: DataFrame
    quarantine: DataFrame


def _checked(df: DataFrame, checks: list[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    # A check holds when its condition is true; null counts as a failure.
    reasons = F.concat_ws(
        ";", *[F.when(~F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    tagged = df.withColumn("reason", reasons)
    valid = tagged.where(F.col("reason") == "").drop("reason")
    invalid = tagged.where(F.col("reason") != "")
    return valid, invalid


def _not_null(*names: str) -> list[tuple[str, Column]]:
    return [(f"{name}_is_null", F.col(name).isNotNull()) for name in names]


def ingest_job_log(job_log: DataFrame) -> Ingested:
    """Clean job table: one row per (job_id, export_time), plus ``run_date``.

    Several exports of one job all stay; merging them is a separate step.
    Rows are range-partitioned by run date before deduplication so a write
    partitioned by ``run_date`` makes few files per day, and the same shuffle
    serves the deduplication.
    """
    checks = _not_null("job_id", "job_project", "user_email", "job_type", "state",
                       "creation_time", "export_time")
    checks += [
        ("unknown_state", F.col("state").isin(*JOB_STATES)),
        ("start_time_is_null",
         F.col("start_time").isNotNull() | (F.col("state") == "PENDING")),
    ]
    valid, invalid = _checked(job_log, checks)
    clean = (
        valid.withColumn("run_date", utc_date(F.col("start_time")))
        .repartitionByRange("run_date", "job_id")
        .distinct()
    )
    return Ingested(clean, invalid)


def ingest_table_catalog(table_catalog: DataFrame) -> Ingested:
    """Clean table catalog: one row per table key, plus creation date and full name."""
    checks = _not_null("project_id", "dataset_id", "table_id", "creation_time", "type")
    valid, invalid = _checked(table_catalog, checks)
    clean = valid.distinct().select(
        *table_catalog.columns,
        epoch_millis_date(F.col("creation_time")).alias("creation_date"),
        qualified_name(F.col("project_id"), F.col("dataset_id"), F.col("table_id"))
        .alias("full_table"),
    )
    return Ingested(clean, invalid)


def ingest_column_catalog(column_catalog: DataFrame) -> Ingested:
    """Clean column catalog: one row per table column, plus family and full name."""
    checks = _not_null("table_catalog", "table_schema", "table_name", "column_name")
    valid, invalid = _checked(column_catalog, checks)
    clean = valid.distinct().select(
        *column_catalog.columns,
        strip_date_suffix(F.col("table_name")).alias("table_family"),
        qualified_name(F.col("table_catalog"), F.col("table_schema"), F.col("table_name"))
        .alias("full_table"),
    )
    return Ingested(clean, invalid)
