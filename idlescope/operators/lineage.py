"""Write lineage between tables, and idleness propagated through it.

A finished, successful job that writes a catalog table (not an anonymous
result table, whose dataset starts with ``_``) makes an edge from each table
it read to the table it wrote. The closure is computed breadth first: each
round joins only the pairs found in the previous round with the edges, so
every pair is found once, at its shortest distance. Each round's pairs are
checkpointed to the session's checkpoint directory, which cuts the plan's
lineage and lets a lost executor recompute from the last round.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlescope import TABLE_KEY
from idlescope.functions.dates import days_before, utc_date
from idlescope.operators.families import expand_wildcards, last_use_with_wildcards
from idlescope.operators.tables import distinct_tables
from idlescope.session import checkpoint_root


def _node(prefix: str = "") -> F.Column:
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in TABLE_KEY])


def _materialize(df: DataFrame) -> DataFrame:
    # Checkpoint, then re-project so the next round's self join sees fresh
    # attribute ids.
    saved = df.checkpoint()
    return saved.select(*[F.col(c).alias(c) for c in saved.columns])


def _is_lineage_write() -> F.Column:
    dest = F.col("destination_table")
    return ((F.col("state") == "DONE") & F.col("error_reason").isNull() & dest.isNotNull()
            & ~F.coalesce(dest["dataset_id"].startswith("_"), F.lit(True)))


def lineage_edges(job_log: DataFrame) -> DataFrame:
    """Distinct (up, down) table pairs: ``up`` was read by a job that wrote ``down``."""
    writes = job_log.where(_is_lineage_write())
    return (writes.select(F.explode("referenced_tables").alias("up"),
                          F.col("destination_table").alias("down"))
            .where(F.col("up") != F.col("down"))
            .distinct())


def lineage_closure(job_log: DataFrame) -> DataFrame:
    """Every (table, upstream table) pair joined by one or more edges, with
    the fewest edges on a path.

    A round keeps only pairs no earlier round found, so cycles end too. Each
    round stores its own pairs; the result is the union of the rounds. Tables
    are numbered first, so that rounds shuffle and store numbers, not names.
    """
    checkpoint_root(job_log.sparkSession)
    named = _materialize(lineage_edges(job_log))
    numbers = _materialize(named.select(F.col("up").alias("t")).union(named.select("down")).distinct()
                           .withColumn("n", F.monotonically_increasing_id()))
    edges = _materialize(
        named.join(numbers.select(F.col("t").alias("up"), F.col("n").alias("up_n")), "up")
        .join(numbers.select(F.col("t").alias("down"), F.col("n").alias("down_n")), "down")
        .select(F.col("up_n").alias("up"), F.col("down_n").alias("down")))
    found = _materialize(edges.select(F.col("down").alias("table"), F.col("up").alias("upstream"), F.lit(1).alias("hops")))
    frontier = found
    hops = 1
    while True:
        step = (frontier.alias("f")
                .join(edges.alias("e"), F.col("f.upstream") == F.col("e.down"))
                .select(F.col("f.table").alias("table"), F.col("e.up").alias("upstream"))
                .where(F.col("table") != F.col("upstream"))
                .distinct())
        new = _materialize(step.join(found, ["table", "upstream"], "left_anti")
                           .withColumn("hops", F.lit(hops + 1)))
        if new.isEmpty():
            break
        hops += 1
        found = found.unionByName(new)
        frontier = new
    found = (found.join(numbers.select(F.col("n").alias("table"), F.col("t").alias("table_key")), "table")
             .join(numbers.select(F.col("n").alias("upstream"), F.col("t").alias("upstream_key")), "upstream"))
    return found.select(
        *[F.col("table_key")[c].alias(c) for c in TABLE_KEY],
        *[F.col("upstream_key")[c].alias(f"up_{c}") for c in TABLE_KEY],
        F.col("hops").cast("int").alias("hops"),
    )


def idle_through_lineage(job_log: DataFrame, table_catalog: DataFrame, as_of: date,
                         recent_days: int = 90) -> DataFrame:
    """Catalog tables read by pipelines whose output nobody uses.

    A table is *live* when a job that does not write a catalog table (an
    ad-hoc or reporting query) read it in the last ``recent_days``, or when a
    table written from it is live. Liveness flows upstream along the lineage
    edges until nothing changes. Every catalog table that feeds at least one
    other table gets a row; ``idle_through_lineage`` is true when it is not
    live: its only readers are pipelines whose outputs are themselves idle,
    so the whole chain is a candidate for retirement. Reading through a
    wildcard reads every catalog table it matches.
    """
    spark = job_log.sparkSession
    checkpoint_root(spark)
    cutoff = days_before(as_of, recent_days)
    reads = job_log.where(F.col("query").isNotNull() & ~_is_lineage_write()).select(
        utc_date(F.col("start_time")).alias("run_date"), F.explode("referenced_tables").alias("t"))
    direct = reads.groupBy("t").agg(F.max("run_date").alias("last_run_date")).select("t.*", "last_run_date")
    direct = last_use_with_wildcards(direct, table_catalog).select(
        _node().alias("t"), F.col("last_run_date").alias("last_direct_read"))
    pipeline_reads = job_log.where(_is_lineage_write()).select(
        utc_date(F.col("start_time")).alias("run_date"), F.explode("referenced_tables").alias("t"))
    last_pipeline = (pipeline_reads.groupBy("t").agg(F.max("run_date").alias("last_run_date"))
                     .select("t.*", "last_run_date"))
    last_pipeline = last_use_with_wildcards(last_pipeline, table_catalog).select(
        _node().alias("t"), F.col("last_run_date").alias("last_pipeline_read"))

    named = lineage_edges(job_log)
    matched = (expand_wildcards(named.select("up.*", "down"),
                                table_catalog.select(*TABLE_KEY).distinct())
               .select(_node().alias("up"), "down").where(F.col("up") != F.col("down")))
    edges = _materialize(named.unionByName(matched).distinct())
    live = _materialize(direct.where(F.col("last_direct_read") >= cutoff).select("t"))
    frontier = live
    while True:
        upstream = (frontier.join(edges, F.col("t") == F.col("down"))
                    .select(F.col("up").alias("t")).distinct())
        new = _materialize(upstream.join(live, "t", "left_anti"))
        if new.isEmpty():
            break
        live = live.unionByName(new)
        frontier = new

    live_flag = live.withColumn("live", F.lit(True))
    downstream = (edges.join(live_flag.withColumnRenamed("t", "down"), "down", "left")
                  .groupBy(F.col("up").alias("t")).agg(
                      F.count(F.lit(1)).alias("downstream_tables"),
                      F.count(F.col("live")).alias("live_downstream_tables")))
    catalog = distinct_tables(table_catalog).select(_node().alias("t"))
    return (catalog.join(downstream, "t")
            .join(direct, "t", "left")
            .join(last_pipeline, "t", "left")
            .join(live_flag, "t", "left")
            .select(*[F.col("t")[c].alias(c) for c in TABLE_KEY],
                    "downstream_tables", "live_downstream_tables",
                    "last_direct_read", "last_pipeline_read",
                    F.col("live").isNull().alias("idle_through_lineage")))


def idle_refresh_cost(job_log: DataFrame, table_catalog: DataFrame, as_of: date,
                      recent_days: int = 90) -> DataFrame:
    """Catalog tables that pipelines keep writing but nobody reads.

    Storage cost shows what an idle table costs to keep; this shows what it
    costs to keep refreshing. A table qualifies when a lineage write (see
    ``lineage_edges``) produced it in the last ``recent_days`` and no job
    referenced it in that time, apart from its own writers reading the
    table they write (a MERGE or an append that reads its target). The
    compute of those recent writes is summed per table: processed bytes and
    slot milliseconds, with each job counted once however often the log
    repeats its row.

    Per-job values are reduced by (table, job) first, which spreads a table
    written by many jobs over many tasks; reads are reduced per table
    map-side, so a hot table sends one partial row per task.
    """
    cutoff = days_before(as_of, recent_days)
    dest = F.col("destination_table")
    writes = (job_log.where(_is_lineage_write())
              .select(*[dest[c].alias(c) for c in TABLE_KEY], "job_id",
                      utc_date(F.col("start_time")).alias("run_date"),
                      "total_bytes_processed", "total_slot_ms")
              .groupBy(*TABLE_KEY, "job_id").agg(
                  F.max("run_date").alias("run_date"),
                  F.max("total_bytes_processed").alias("bytes_processed"),
                  F.max("total_slot_ms").alias("slot_ms")))
    recent = F.col("run_date") >= cutoff
    per_table = writes.groupBy(*TABLE_KEY).agg(
        F.count(F.when(recent, F.lit(1))).alias("refresh_jobs"),
        F.sum(F.when(recent, F.col("bytes_processed"))).alias("bytes_processed"),
        F.sum(F.when(recent, F.col("slot_ms"))).alias("slot_ms"),
        F.max("run_date").alias("last_refresh_date"),
    ).where(F.col("refresh_jobs") > 0)

    own_target = F.coalesce(
        (F.col("t.project_id") == dest["project_id"])
        & (F.col("t.dataset_id") == dest["dataset_id"])
        & (F.col("t.table_id") == dest["table_id"]), F.lit(False))
    reads = (job_log.select(utc_date(F.col("start_time")).alias("run_date"), "destination_table",
                            F.explode("referenced_tables").alias("t"))
             .where(~own_target)
             .groupBy(*[F.col("t")[c].alias(c) for c in TABLE_KEY])
             .agg(F.max("run_date").alias("last_run_date")))
    reads = last_use_with_wildcards(reads, table_catalog).withColumnRenamed("last_run_date", "last_read_date")
    catalog = distinct_tables(table_catalog).select(*TABLE_KEY, "size_bytes")
    return (catalog.join(per_table, list(TABLE_KEY))
            .join(reads, list(TABLE_KEY), "left")
            .where(F.col("last_read_date").isNull() | (F.col("last_read_date") < cutoff))
            .select(*TABLE_KEY, "size_bytes", "refresh_jobs", "bytes_processed", "slot_ms",
                    "last_refresh_date", "last_read_date"))
