"""Column-side steps: mining usage from total_logs and matching the catalog.

Usage is credited per (project, dataset, table family, column) from the
query kept in total_logs for each table. The catalog is matched to usage on
column name and table family only, ignoring project and dataset, which is
the audit's long-standing rule: a column is treated as used when any
same-named family uses it.

``columns_with_last_use`` .. ``latest_stale_column`` expose that match row by
row, which fans out to n rows for a name shared by n datasets. The report
itself (``unused_columns_rows``) first reduces usage to one row per (family,
column) holding its newest stale date, which gives the same findings with a
one-to-one join.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idlescope.functions.dates import days_before
from idlescope.functions.labels import (
    COLUMN_NEVER_MATCHED,
    COLUMN_RECENT,
    COLUMN_STALE,
    RECENT_DAYS,
    column_severity,
)
from idlescope.functions.mining import column_refs
from idlescope.functions.names import log_table_family, qualified_name, strip_date_suffix
from idlescope.session import spread

USAGE_KEY = ("project_id", "dataset_id", "table_id", "column_name")


def mine_column_refs(queries: DataFrame, query_col: str = "query") -> DataFrame:
    """Distinct non-null query texts with the column names each mentions."""
    return (queries.select(query_col).where(F.col(query_col).isNotNull()).distinct()
            .select(F.col(query_col).alias("query"),
                    column_refs(F.col(query_col)).alias("column_names")))


def explode_names(names: Column) -> Column:
    """One row per name; a row with no names yields a null to drop.

    A plain explode would make Spark infer a ``size(names) > 0`` filter and
    push it, mining included, below the generator, mining every text twice.
    """
    return F.explode_outer(names)


def attribute_columns(total_logs: DataFrame) -> DataFrame:
    """One row per total_logs row and column name its query mentions,
    credited to the row's project, dataset and log-side table family."""
    return total_logs.select(
        "project_id", "dataset_id",
        log_table_family(F.col("table_id")).alias("table_id"),
        explode_names(column_refs(F.col("query"))).alias("column_name"),
        "last_run_date",
    ).where(F.col("column_name").isNotNull())


def newest_column_use(attributed: DataFrame) -> DataFrame:
    """Latest use per (project, dataset, family, column): the used_columns report."""
    return attributed.groupBy(*USAGE_KEY).agg(
        F.max("last_run_date").alias("last_run_date")
    ).select("dataset_id", "project_id", "table_id", "column_name", "last_run_date")


def column_last_use(used_columns: DataFrame) -> DataFrame:
    """Latest use per family and column, with the dotted family name."""
    return used_columns.groupBy(*USAGE_KEY).agg(
        F.max("last_run_date").alias("last_run_date")
    ).select(
        qualified_name(F.col("project_id"), F.col("dataset_id"), F.col("table_id"))
        .alias("table_name"),
        *USAGE_KEY, "last_run_date",
    )


def _catalog_columns(columns: DataFrame) -> DataFrame:
    # Physical dotted name plus the catalog-side family of each catalog row.
    return columns.select(
        qualified_name(F.col("table_catalog"), F.col("table_schema"), F.col("table_name"))
        .alias("table_name"),
        F.col("table_catalog").alias("project_id"),
        F.col("table_schema").alias("dataset_id"),
        strip_date_suffix(F.col("table_name")).alias("table_id"),
        "column_name",
    )


def distinct_columns(columns: DataFrame) -> DataFrame:
    """Distinct catalog columns with dotted physical name and table family.

    Hardly any catalog row repeats, so rows are dealt out before they are
    compared: no task holds all columns of the file that it reads.
    """
    key = ["table_catalog", "table_schema", "table_name", "column_name"]
    return _catalog_columns(spread(columns.select(*key), *key).distinct())


def columns_with_last_use(columns: DataFrame, used_columns: DataFrame) -> DataFrame:
    """Every distinct catalog column paired with each usage row of its column
    name and family; ``matched`` is false (and usage fields null) without one.

    Pairs can outnumber both inputs many times over, so all partitions share them.
    """
    usage = used_columns.select(
        "table_id", "column_name",
        F.col("project_id").alias("usage_project_id"),
        F.col("dataset_id").alias("usage_dataset_id"),
        "last_run_date",
        F.lit(True).alias("matched"),
    )
    keys = ["table_id", "column_name"]
    return spread(distinct_columns(columns), *keys).join(usage, keys, "left").select(
        "table_name", "table_id", "column_name", "usage_project_id", "usage_dataset_id",
        "last_run_date", F.coalesce(F.col("matched"), F.lit(False)).alias("matched"),
    )


def classify_columns(paired: DataFrame, as_of: date) -> DataFrame:
    return paired.select(
        "table_name", "table_id", "column_name", "usage_project_id", "usage_dataset_id",
        "last_run_date",
        column_severity(F.col("matched"), F.col("last_run_date"), as_of).alias("severity_group"),
    )


def stale_columns(classified: DataFrame) -> DataFrame:
    """Drop matches used in the last three months, before picking one row per column."""
    return classified.where(F.col("severity_group") != COLUMN_RECENT)


def latest_stale_column(stale: DataFrame) -> DataFrame:
    """Newest stale usage per physical table and column.

    Matches are reduced to their newest date before anything is sorted, so
    memory grows with the columns and not with their matches.
    """
    newest = stale.groupBy("table_name", "table_id", "column_name", "severity_group").agg(
        F.max("last_run_date").alias("last_run_date"))
    window = Window.partitionBy("table_name", "column_name").orderBy(
        F.col("last_run_date").desc_nulls_last())
    return (newest.withColumn("_rank", F.row_number().over(window))
            .where(F.col("_rank") == 1)
            .select("table_name", "table_id", "column_name", "last_run_date", "severity_group"))


def collapse_shards(findings: DataFrame) -> DataFrame:
    """Merge date shards: strip every _YYYYMMDD from the whole dotted name and
    keep one row per distinct finding."""
    return findings.select(
        strip_date_suffix(F.col("table_name")).alias("table_name"),
        "column_name", "last_run_date", "severity_group",
    ).distinct()


def usage_summary(used_columns: DataFrame, as_of: date) -> DataFrame:
    """One row per (family, column) that has usage: its newest stale date
    (null when every use is recent or undated)."""
    cutoff = days_before(as_of, RECENT_DAYS)
    stale_date = F.when(F.col("last_run_date") < cutoff, F.col("last_run_date"))
    return used_columns.groupBy("table_id", "column_name").agg(
        F.max(stale_date).alias("stale_date"), F.lit(True).alias("matched"))


def unused_columns_rows(columns: DataFrame, used_columns: DataFrame, as_of: date) -> DataFrame:
    """Idle columns per table with date shards merged, with a severity label.

    Same findings as classify, drop recent, newest per column and collapse,
    computed without the fan-out: a column without any usage match is
    'more than 6'; one whose newest stale match is older than 90 days is
    'bet.3 and 6 m' with that date; one with only recent matches is not
    reported. Shards of a table share their columns, so the catalog is reduced
    to distinct merged names before the join.
    """
    summary = usage_summary(used_columns, as_of)
    matched = F.coalesce(F.col("matched"), F.lit(False))
    severity: Column = (F.when(~matched, COLUMN_NEVER_MATCHED)
                        .when(F.col("stale_date").isNotNull(), COLUMN_STALE))
    return (
        _catalog_columns(columns)
        .select(strip_date_suffix(F.col("table_name")).alias("table_name"), "table_id", "column_name")
        .distinct()
        .join(summary, ["table_id", "column_name"], "left")
        .select(
            "table_name",
            "column_name",
            F.col("stale_date").alias("last_run_date"),
            severity.alias("severity_group"),
        )
        .where(F.col("severity_group").isNotNull())
        .distinct()
    )
