"""Table-side steps of the idle-table report.

The catalog is reduced to one row per table key with a hash aggregate, which
leaves it hash-partitioned on the same key as the last-access side: the left
join that follows then needs no further shuffle of either side. Repeated
exports of a dataset hold identical rows, so the reduction is exact.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlescope import TABLE_KEY
from idlescope.functions.costs import annual_cost, monthly_cost, size_gb
from idlescope.functions.dates import epoch_millis_date
from idlescope.functions.labels import last_run_or_sentinel, table_severity, table_type_label
from idlescope.functions.names import qualified_name


def distinct_tables(tables: DataFrame) -> DataFrame:
    """One row per table key; exact repeats of a catalog row count once."""
    return tables.groupBy(*TABLE_KEY).agg(
        F.max("type").alias("type"),
        F.max("creation_time").alias("creation_time"),
        F.max("size_bytes").alias("size_bytes"),
    )


def table_storage(tables: DataFrame) -> DataFrame:
    """Stored bytes per table key (a view has 0, unknown size stays null)."""
    return distinct_tables(tables).select(*TABLE_KEY, F.col("size_bytes").alias("bytes"))


def qualified_names(tables: DataFrame) -> DataFrame:
    return tables.select(*TABLE_KEY).distinct().select(
        *TABLE_KEY, qualified_name(*[F.col(c) for c in TABLE_KEY]).alias("full_table"))


def tables_with_last_access(tables: DataFrame, last_access: DataFrame) -> DataFrame:
    """Every catalog table with its last run date and last user (null if never
    referenced); log entries for tables outside the catalog drop out."""
    access = last_access.select(*TABLE_KEY, "last_run_date",
                                F.col("user_email").alias("last_called_by"))
    return distinct_tables(tables).join(access, list(TABLE_KEY), "left").select(
        *TABLE_KEY, "type", "creation_time", "size_bytes", "last_run_date", "last_called_by")


def classify_tables(with_access: DataFrame, as_of: date) -> DataFrame:
    creation = epoch_millis_date(F.col("creation_time"))
    return with_access.select(
        *TABLE_KEY,
        creation.alias("creation_date"),
        "last_run_date",
        table_severity(creation, F.col("last_run_date"), as_of).alias("severity_groups"),
    )


def flagged_tables(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("severity_groups").isNotNull())


def unused_tables_rows(with_access: DataFrame, as_of: date, discount: float = 0.0) -> DataFrame:
    """Flagged tables with size, costs and last user, in report column order."""
    creation = epoch_millis_date(F.col("creation_time"))
    labelled = with_access.select(
        "*",
        creation.alias("creation_date"),
        table_severity(creation, F.col("last_run_date"), as_of).alias("severity_groups"),
    ).where(F.col("severity_groups").isNotNull())
    return labelled.select(
        qualified_name(*[F.col(c) for c in TABLE_KEY]).alias("full_table"),
        last_run_or_sentinel(F.col("last_run_date")).alias("last_modified_date"),
        "severity_groups",
        size_gb(F.col("size_bytes")).alias("size_gb"),
        monthly_cost(F.col("size_bytes")).alias("monthly_cost"),
        annual_cost(F.col("size_bytes"), discount).alias("annual_cost"),
        "last_called_by",
        *TABLE_KEY,
        table_type_label(F.col("type")).alias("type"),
        "creation_date",
    )
