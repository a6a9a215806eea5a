"""Idle time and size per table family, with wildcard references resolved.

Date-sharded tables are one family (``events_20240101`` .. ``events``), and a
logged wildcard reference such as ``events_*`` counts as use of every shard
in its dataset whose name starts with the text before the ``*``.

Matching a prefix is a range condition, which Spark cannot hash. Instead each
catalog name is cut at every prefix length that occurs among the wildcards (a
short list, bounded by the longest table name) and the cut is equi-joined
with the wildcard prefixes, so no dataset's tables are paired with all of its
wildcards.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlescope import TABLE_KEY
from idlescope.functions.dates import age_days, epoch_millis_date
from idlescope.functions.names import log_table_family, strip_date_suffix
from idlescope.operators.tables import distinct_tables


def expand_wildcards(references: DataFrame, catalog_keys: DataFrame) -> DataFrame:
    """Rows of ``references`` that name a wildcard, once per catalog table it matches."""
    wildcards = references.where(F.col("table_id").endswith("*")).withColumn(
        "prefix", F.expr("substring(table_id, 1, char_length(table_id) - 1)")).drop("table_id")
    # Each catalog table is cut only at the prefix lengths that wildcards of
    # its own dataset use, so the prefix join stays an equi-join and a table
    # meets no more prefixes than its dataset's wildcards have lengths.
    lengths = (wildcards.select("project_id", "dataset_id", F.char_length("prefix").alias("n"))
               .distinct())
    cuts = (catalog_keys.join(lengths, ["project_id", "dataset_id"])
            .where(F.char_length("table_id") >= F.col("n"))
            .select(*TABLE_KEY, F.expr("substring(table_id, 1, n)").alias("prefix")))
    return (cuts.join(wildcards, ["project_id", "dataset_id", "prefix"])
            .select(*references.columns))


def wildcard_matches(catalog_keys: DataFrame, total_logs_rows: DataFrame) -> DataFrame:
    """Last run date per catalog table from wildcard references."""
    per_name = (total_logs_rows.where(F.col("table_id").endswith("*"))
                .groupBy(*TABLE_KEY).agg(F.max("last_run_date").alias("last_run_date")))
    return (expand_wildcards(per_name, catalog_keys)
            .groupBy(*TABLE_KEY).agg(F.max("last_run_date").alias("last_run_date")))


def last_use_with_wildcards(uses: DataFrame, table_catalog: DataFrame) -> DataFrame:
    """Last date per table of ``uses`` (table key, last_run_date), a wildcard
    counting as a use of every catalog table it matches."""
    matched = wildcard_matches(table_catalog.select(*TABLE_KEY).distinct(), uses)
    return (uses.select(*TABLE_KEY, "last_run_date").unionByName(matched)
            .groupBy(*TABLE_KEY).agg(F.max("last_run_date").alias("last_run_date")))


def unused_table_families(table_catalog: DataFrame, total_logs_rows: DataFrame,
                          as_of: date) -> DataFrame:
    catalog = distinct_tables(table_catalog)
    keys = catalog.select(*TABLE_KEY)
    exact = (total_logs_rows.select(*TABLE_KEY, "last_run_date")
             .join(keys, list(TABLE_KEY), "left_semi"))
    counted = (exact.unionByName(wildcard_matches(keys, total_logs_rows))
               .groupBy(*TABLE_KEY).agg(F.max("last_run_date").alias("last_run_date")))
    per_table = catalog.join(counted, list(TABLE_KEY), "left").select(
        "project_id", "dataset_id",
        strip_date_suffix(F.col("table_id")).alias("family"),
        "size_bytes",
        epoch_millis_date(F.col("creation_time")).alias("creation_date"),
        "last_run_date",
    )
    return per_table.groupBy("project_id", "dataset_id", "family").agg(
        F.count(F.lit(1)).alias("tables"),
        F.sum("size_bytes").alias("size_bytes"),
        F.min("creation_date").alias("creation_date"),
        F.max("last_run_date").alias("last_run_date"),
    ).withColumn("idle_days", age_days(as_of, F.col("last_run_date")))


# A date shard ends its name part with an underscore and eight digits.
SHARD_SUFFIX = r"_([0-9]{8})(?:_|$)"


def shard_retention(table_catalog: DataFrame, job_log: DataFrame) -> DataFrame:
    """Per date-sharded family, the old shards no query has read.

    A catalog table is a shard when its name holds ``_YYYYMMDD``; a family
    is the name with those suffixes removed. A shard counts as read when any job
    references it by its exact key or through a wildcard that matches it.
    Shards older than the oldest read one (all shards when none is read) are
    candidates for an expiry policy; ``wildcard_jobs`` counts jobs that read
    the family under its own name through a wildcard.
    """
    shards = (distinct_tables(table_catalog)
              .select(*TABLE_KEY, "size_bytes",
                      F.regexp_extract("table_id", SHARD_SUFFIX, 1).alias("shard"),
                      strip_date_suffix(F.col("table_id")).alias("family"))
              .where(F.col("shard") != ""))
    refs = job_log.select("job_id", F.inline("referenced_tables"))
    used = refs.select(*TABLE_KEY).distinct().withColumn("last_run_date", F.lit(None).cast("date"))
    read = last_use_with_wildcards(used, table_catalog).select(*TABLE_KEY, F.lit(True).alias("read"))
    wildcard = (refs.where(F.col("table_id").endswith("*"))
                .select("job_id", "project_id", "dataset_id",
                        F.regexp_replace(log_table_family(F.col("table_id")), r"\*$", "")
                        .alias("family"))
                .groupBy("project_id", "dataset_id", "family")
                .agg(F.count_distinct("job_id").alias("wildcard_jobs")))
    marked = shards.join(read, list(TABLE_KEY), "left")
    per_family = marked.groupBy("project_id", "dataset_id", "family").agg(
        F.count(F.lit(1)).alias("shards"),
        F.sum("size_bytes").alias("size_bytes"),
        F.min("shard").alias("oldest_shard"),
        F.max("shard").alias("newest_shard"),
        F.count("read").alias("read_shards"),
        F.min(F.when(F.col("read"), F.col("shard"))).alias("oldest_read_shard"),
    )
    cutoff = per_family.select("project_id", "dataset_id", "family", "oldest_read_shard")
    unread_old = (marked.join(cutoff, ["project_id", "dataset_id", "family"])
                  .where(F.col("oldest_read_shard").isNull()
                         | (F.col("shard") < F.col("oldest_read_shard")))
                  .groupBy("project_id", "dataset_id", "family")
                  .agg(F.count(F.lit(1)).alias("unread_old_shards"),
                       F.sum("size_bytes").alias("unread_old_bytes")))
    return (per_family.join(unread_old, ["project_id", "dataset_id", "family"], "left")
            .join(wildcard, ["project_id", "dataset_id", "family"], "left")
            .select("project_id", "dataset_id", "family", "shards", "size_bytes",
                    "oldest_shard", "newest_shard", "read_shards", "oldest_read_shard",
                    F.coalesce(F.col("unread_old_shards"), F.lit(0)).alias("unread_old_shards"),
                    "unread_old_bytes",
                    F.coalesce(F.col("wildcard_jobs"), F.lit(0)).alias("wildcard_jobs")))
