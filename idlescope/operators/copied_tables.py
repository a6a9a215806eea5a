"""Tables with nearly the same columns, found without comparing all pairs.

Families with equal columns form one class, and only classes are compared. Two
sets that share enough must share one of their rarest columns, so each class is
looked up by just those, and common columns such as ``id`` pair hardly any.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idlescope.functions.names import qualified_name, strip_date_suffix
from idlescope.session import new_work_dir

FAMILY = ("project_id", "dataset_id", "family")


def _families(table_catalog: DataFrame, column_catalog: DataFrame) -> DataFrame:
    """(family key, name, created, columns): distinct lower-case column names, sorted."""
    created = table_catalog.groupBy("project_id", "dataset_id", strip_date_suffix(F.col("table_id")).alias("family")).agg(
        F.min("creation_time").alias("created"))
    columns = column_catalog.groupBy(F.col("table_catalog").alias("project_id"), F.col("table_schema").alias("dataset_id"),
                                     strip_date_suffix(F.col("table_name")).alias("family")).agg(
        F.array_sort(F.collect_set(F.lower("column_name"))).alias("columns"))
    return columns.join(created, list(FAMILY), "left").withColumn("name", qualified_name(*map(F.col, FAMILY)))


def _rarest(classes: DataFrame, min_likeness: float) -> DataFrame:
    """Each class with its columns from the rarest on, as many as a similar class must share one of."""
    column = F.explode("columns").alias("column")
    frequency = classes.select(column).groupBy("column").agg(F.count(F.lit(1)).alias("n"))
    ordered = (classes.select("class", column).join(frequency, "column")
               .groupBy("class").agg(F.array_sort(F.collect_list(F.struct("n", "column"))).alias("ordered")))
    size = F.size("ordered")
    needed = size - F.ceil(size * min_likeness - 1e-9).cast("int") + 1
    return classes.join(ordered, "class").select("class", "columns", F.slice("ordered", F.lit(1), needed)["column"].alias("rarest"))


def _likeness(a: Column, b: Column) -> Column:
    shared = F.size(F.array_intersect(a, b))
    return shared / (F.size(a) + F.size(b) - shared)


def copied_tables(table_catalog: DataFrame, column_catalog: DataFrame, min_likeness: float = 0.8) -> DataFrame:
    """Table families that others resemble: how many do, how many have the same columns, and the oldest of them all.

    Likeness is the number of shared columns divided by the number that either
    has. Dated shards are one family; families without a creation time count
    as the newest.
    """
    spark = table_catalog.sparkSession
    path = new_work_dir(spark, "families")
    _families(table_catalog, column_catalog).withColumn("class", F.unhex(F.sha2(F.to_json("columns"), 256))).write.parquet(path)
    families = spark.read.parquet(path)
    age = F.struct(F.col("created").isNull().alias("unknown"), "created", "name")
    classes = families.groupBy("class").agg(F.any_value("columns").alias("columns"), F.count(F.lit(1)).alias("members"), F.min(age).alias("oldest"))

    rare = _rarest(classes.select("class", "columns"), min_likeness)
    keyed = rare.withColumn("column", F.explode("rarest"))
    a, b = keyed.alias("a"), keyed.alias("b")
    size_a, size_b = F.size("a.columns"), F.size("b.columns")
    # Of several shared columns only the first brings a pair together, so each pair comes once.
    pairs = (a.join(b, F.col("a.column") == F.col("b.column"))
             .where((F.col("a.class") != F.col("b.class")) & (size_a >= size_b * min_likeness - 1e-9) & (size_b >= size_a * min_likeness - 1e-9)
                    & (F.array_min(F.array_intersect("a.rarest", "b.rarest")) == F.col("a.column"))
                    & (_likeness(F.col("a.columns"), F.col("b.columns")) >= min_likeness))
             .select(F.col("a.class").alias("class"), F.col("b.class").alias("other")))
    others = (pairs.join(classes.select(F.col("class").alias("other"), "members", "oldest"), "other")
              .groupBy("class").agg(F.sum("members").alias("similar"), F.min("oldest").alias("oldest_similar")))
    found = (classes.join(others, "class", "left")
             .select("class", (F.col("members") - 1).alias("identical"), (F.col("members") - 1 + F.coalesce("similar", F.lit(0))).alias("copies"),
                     F.least("oldest", F.coalesce("oldest_similar", "oldest"))["name"].alias("oldest"))
             .where(F.col("copies") > 0))
    return families.select(*FAMILY, "class").join(found, "class").select(*FAMILY, "copies", "identical", "oldest")
