"""Where the storage money goes.

* ``idle_column_cost``: what storing each idle column costs.
* ``storage_bill_changes``: why each project's bill changed from month to month.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idlescope import TABLE_KEY
from idlescope.functions.costs import BYTES_PER_GB, PRICE_PER_GB_MONTH
from idlescope.functions.names import qualified_name, strip_date_suffix
from idlescope.operators.tables import distinct_tables


def _cost(size_bytes: Column) -> Column:
    return size_bytes / F.lit(BYTES_PER_GB) * PRICE_PER_GB_MONTH


def idle_column_cost(unused_columns: DataFrame, column_catalog: DataFrame, table_catalog: DataFrame) -> DataFrame:
    """The unused_columns report with the number of physical tables behind each finding and the monthly cost of its column.

    The catalogs hold no column sizes, so each column of a table is taken to
    fill an equal part of it. The cost is null if no size is known.
    """
    columns = column_catalog.select(F.col("table_catalog").alias("project_id"), F.col("table_schema").alias("dataset_id"),
                                    F.col("table_name").alias("table_id"), "column_name").distinct()
    part = (columns.groupBy(*TABLE_KEY).agg(F.count(F.lit(1)).alias("columns"))
            .join(distinct_tables(table_catalog).select(*TABLE_KEY, "size_bytes"), list(TABLE_KEY), "left")
            .select(*TABLE_KEY, (F.col("size_bytes") / F.col("columns")).alias("part_bytes")))
    per_family = (columns.join(part, list(TABLE_KEY))
                  .groupBy(strip_date_suffix(qualified_name(*map(F.col, TABLE_KEY))).alias("table_name"), "column_name")
                  .agg(F.count(F.lit(1)).alias("tables"), _cost(F.sum("part_bytes")).alias("monthly_cost")))
    return unused_columns.select("table_name", "column_name", "severity_group").join(per_family, ["table_name", "column_name"])


def storage_bill_changes(table_sizes: DataFrame) -> DataFrame:
    """Per project and snapshot date, the cost before and after, and the parts of the change.

    cost_before + added - dropped + grown - shrunk = cost_after. Each table is
    compared with itself at the date before, so no pairs of dates are formed.
    """
    # One element for each date on which snapshots were taken.
    dates = table_sizes.agg(F.array_sort(F.collect_set("snapshot_date")).alias("dates"))
    steps = dates.select(F.explode(F.transform(F.sequence(F.lit(2), F.greatest(F.size("dates"), F.lit(2))), lambda i: F.struct(
        F.get("dates", i - 2).alias("snapshot_date"), F.get("dates", i - 1).alias("next_date")))).alias("s")).select("s.*").where("next_date IS NOT NULL")
    cost = F.coalesce(_cost(F.col("size_bytes")), F.lit(0.0))
    sizes = table_sizes.select(*TABLE_KEY, "snapshot_date", cost.alias("cost")).distinct()
    none = F.lit(None).cast("double")
    # A snapshot is "after" at its own date and "before" at the next one.
    both = (sizes.join(steps.select(F.col("next_date").alias("snapshot_date")), "snapshot_date", "left_semi")
            .select(*TABLE_KEY, "snapshot_date", F.col("cost").alias("after"), none.alias("before"))
            .unionByName(sizes.join(steps, "snapshot_date")
                         .select(*TABLE_KEY, F.col("next_date").alias("snapshot_date"), none.alias("after"), F.col("cost").alias("before"))))
    tables = both.groupBy(*TABLE_KEY, "snapshot_date").agg(F.max("before").alias("before"), F.max("after").alias("after"))
    before, after = F.col("before"), F.col("after")

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0.0))

    return (tables
            .groupBy("project_id", "snapshot_date").agg(
                total(before).alias("cost_before"), total(after).alias("cost_after"),
                total(F.when(before.isNull(), after)).alias("added"), total(F.when(after.isNull(), before)).alias("dropped"),
                total(F.when(after > before, after - before)).alias("grown"), total(F.when(after < before, before - after)).alias("shrunk")))
