"""Writing and reading report tables.

A report is replaced whole on every run, so rerunning a job, or running it
again after it was stopped part-way, leaves exactly one run's rows. Reports
are stored as Parquet folders (or catalog tables) with their declared schema,
which keeps dates as dates and nulls as nulls.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Exactly the schema's columns, in its order, cast to its types.

    Casts follow ANSI rules: a value that cannot take its type is an error,
    not a null.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing report columns: {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_report(df: DataFrame, target: str, schema: StructType | None = None,
                 as_table: bool = False, partition_by: list[str] | None = None,
                 location: str | None = None) -> None:
    """Create or replace a report folder (or catalog table with ``as_table``,
    whose files go to ``location`` if given)."""
    out = conform(df, schema) if schema is not None else df
    writer = out.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if location:
        writer = writer.option("path", location)
    if as_table:
        writer.saveAsTable(target)
    else:
        writer.save(target)


def read_report(spark: SparkSession, target: str, schema: StructType | None = None,
                as_table: bool = False) -> DataFrame:
    """Read a stored report; a report that was never written is an error."""
    if as_table:
        df = spark.table(target)
    else:
        reader = spark.read.format("parquet")
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.load(target)
    return conform(df, schema) if schema is not None else df
