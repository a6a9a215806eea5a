"""Which referenced table does a column named in a query belong to?

Each text is mined once: the names it mentions, and the tables that a name
written as ``alias.name`` is limited to. Jobs carry a digest of their text to
these, and the column catalog settles which of a job's tables have the name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idlescope import TABLE_KEY
from idlescope.functions.dates import utc_date
from idlescope.functions.mining import NAME, NAME_PATTERN, RESERVED_WORDS, strip_literals_and_comments, strip_table_text
from idlescope.functions.names import qualified_name
from idlescope.operators.families import expand_wildcards
from idlescope.sources.jobs_table import latest_job_versions

# A full table name in backticks and the word after it, with or without AS; and a name with what is written before it.
_ALIASED_TABLE = rf"`[^`.]++\.[^`.]++\.[^`]++`\s++(?:(?i:as)\s++)?{NAME}"
_DOTTED_NAME = rf"{NAME_PATTERN}(?:\.{NAME})*+"


def _is_reserved(word: Column) -> Column:
    return F.array_contains(F.array(*map(F.lit, RESERVED_WORDS)), F.lower(word))


def mentioned_columns(query: Column) -> Column:
    """Array of (name, only_in): names in lower case, each with the full name of the table that its alias stands for.

    ``only_in`` is null for a name without an alias before it. A table name may
    end in ``*``. The names are those of ``column_refs``.
    """
    text = strip_literals_and_comments(query)
    aliases = F.filter(F.transform(F.regexp_extract_all(text, F.lit(_ALIASED_TABLE), 0), lambda m: F.struct(
        F.lower(F.regexp_extract(m, rf"({NAME})$", 1)).alias("alias"), F.regexp_extract(m, "`([^`]+)`", 1).alias("table"))),
        lambda a: ~_is_reserved(a["alias"]))
    chains = F.transform(F.regexp_extract_all(strip_table_text(text), F.lit(_DOTTED_NAME), 0), lambda chain: F.split(F.lower(chain), r"\."))
    words = F.flatten(F.transform(chains, lambda chain: F.transform(chain, lambda word, i: F.struct(
        word.alias("name"), F.when(i > 0, F.get(chain, i - 1)).alias("before")))))

    def tables(word: Column) -> Column:
        limited = F.transform(F.filter(aliases, lambda a: a["alias"] == word["before"]),
                              lambda a: F.struct(word["name"].alias("name"), a["table"].alias("only_in")))
        return F.when(F.size(limited) > 0, limited).otherwise(
            F.array(F.struct(word["name"].alias("name"), F.lit(None).cast("string").alias("only_in"))))

    return F.array_distinct(F.flatten(F.transform(F.filter(words, lambda w: ~_is_reserved(w["name"])), tables)))


def column_owners(job_log: DataFrame, column_catalog: DataFrame) -> DataFrame:
    """Catalog columns that queries name, with the number of jobs and the last date.

    A name counts for every table of its job that has such a column, in any
    case; after an alias, only for the tables with that alias. A wildcard stands
    for all catalog tables it matches.
    """
    jobs = latest_job_versions(job_log).where(F.col("query").isNotNull())
    catalog = column_catalog.select(F.col("table_catalog").alias("project_id"), F.col("table_schema").alias("dataset_id"),
                                    F.col("table_name").alias("table_id"), "column_name").distinct()
    digest = F.unhex(F.sha2("query", 256))  # half the bytes of the hex text, in every shuffle
    reads = (jobs.select(digest.alias("digest"), "job_id", utc_date(F.col("start_time")).alias("day"),
                         F.explode_outer(F.array_distinct("referenced_tables")).alias("t"))
             .where(F.col("t").isNotNull()).select("digest", "job_id", "day", "t.*"))
    mentions = (jobs.select(digest.alias("digest"), "query").dropDuplicates(["digest"])
                .select("digest", F.explode_outer(mentioned_columns(F.col("query"))).alias("m")).where(F.col("m").isNotNull())
                .select("digest", "m.*"))

    # Catalog columns under each name by which jobs refer to their tables.
    names = reads.select(*TABLE_KEY).distinct().withColumn("read_as", F.col("table_id"))
    tables = names.where(~F.col("table_id").endswith("*")).unionByName(expand_wildcards(names, catalog.select(*TABLE_KEY).distinct()))
    columns = tables.join(catalog, list(TABLE_KEY)).withColumn("name", F.lower("column_name"))

    full_name, only_in = qualified_name(*map(F.col, TABLE_KEY)), F.col("only_in")
    is_meant = only_in.isNull() | (only_in == full_name) | (
        only_in.endswith("*") & full_name.startswith(F.substring(only_in, F.lit(1), F.char_length(only_in) - 1)))
    return (reads.withColumnRenamed("table_id", "read_as").join(mentions, "digest").drop("digest")
            .join(columns, ["project_id", "dataset_id", "read_as", "name"]).where(is_meant)
            .groupBy(*TABLE_KEY, "column_name").agg(F.count_distinct("job_id").alias("jobs"), F.max("day").alias("last_run_date")))
