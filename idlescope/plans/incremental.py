"""Keeping total_logs current from delta exports, without rereading the log.

total_logs drops the job project, start time and job id, which decide the
winner, so the stored state is the per-project winners table with those kept;
total_logs is its projection. A delta is reduced to its own winners, and only
the state rows of the (job project, table) keys it touches are ranked again
with them. Other rows pass through: when the delta is small, Spark filters the
state against its keys without shuffling the state.

Applying a delta is idempotent (ranking a row against itself changes
nothing), and deltas can be applied in any order with the same result.
"""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idlescope import schemas
from idlescope.functions.mining import column_refs
from idlescope.functions.names import log_table_family
from idlescope.operators.access import (
    PER_PROJECT_KEY,
    _top1,
    last_access_global,
    per_project_winners,
    winner_order,
)
from idlescope.operators.columns import explode_names
from idlescope.sources.reports import conform
from idlescope.sources.scans import DEFAULT_LOCATIONS, scan_job_log

STATE_COLUMNS = ("job_project", "user_email", "job_type", "last_run_date", "project_id",
                 "dataset_id", "table_id", "query", "last_call", "start_time", "job_id")


def total_logs_state(job_log: DataFrame,
                     locations: Sequence[str] | None = DEFAULT_LOCATIONS) -> DataFrame:
    return per_project_winners(scan_job_log(job_log, locations=locations))


def merge_winners(state: DataFrame, newer: DataFrame,
                  columns: Sequence[str] = STATE_COLUMNS) -> DataFrame:
    """Rank touched keys of ``state`` against ``newer`` winners; keep the rest."""
    state = state.select(*columns)
    newer = newer.select(*columns)
    touched = newer.select(*PER_PROJECT_KEY).distinct()
    untouched = state.join(touched, list(PER_PROJECT_KEY), "left_anti")
    contested = state.join(touched, list(PER_PROJECT_KEY), "left_semi").unionByName(newer)
    ranked = _top1(contested, PER_PROJECT_KEY, winner_order()).select(*columns)
    return untouched.unionByName(ranked)


def apply_delta(state: DataFrame, delta_log: DataFrame,
                locations: Sequence[str] | None = DEFAULT_LOCATIONS) -> DataFrame:
    return merge_winners(state, total_logs_state(delta_log, locations))


def total_logs_from_state(state: DataFrame) -> DataFrame:
    return conform(state, schemas.TOTAL_LOGS)


class WinnersState:
    """Per-(job project, table) winners, kept as a table that updates append to.

    An update adds its own winners; reading ranks what has been added and
    keeps one winner per key. Ranking a row against itself changes nothing, so
    updates may repeat, run again after a failure and come in any order.
    ``compact`` writes the current winners as a new generation and then names
    it as the current one, so a compaction that stops part-way has no effect.
    Earlier generations stay until someone deletes them. No update may run
    during a compaction.
    """

    def __init__(self, spark: SparkSession, root: str, mine_names: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.mine_names = mine_names
        self.columns = (*STATE_COLUMNS, "column_names") if mine_names else STATE_COLUMNS
        self.schema = f"{WINNERS_DDL}{', column_names array<string>' if mine_names else ''}"

    def _read(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def _generation(self) -> int:
        return self._read("generations", "generation int").agg(F.max("generation")).first()[0] or 0

    def apply(self, newer: DataFrame) -> None:
        """Add ``newer`` winners (per_project_winners rows)."""
        if self.mine_names:
            newer = newer.withColumn("column_names", column_refs(F.col("query")))
        target = f"{self.root}/winners-{self._generation()}"
        newer.select(*self.columns).write.mode("append").parquet(target)

    def winners(self) -> DataFrame:
        added = self._read(f"winners-{self._generation()}", self.schema)
        return _top1(added, PER_PROJECT_KEY, winner_order()).select(*self.columns)

    def compact(self) -> None:
        """Rewrite the state with one row per key; worth it after many small updates."""
        generation = self._generation() + 1
        self.winners().write.mode("overwrite").parquet(f"{self.root}/winners-{generation}")
        named = self.spark.createDataFrame([(generation,)], "generation int")
        named.write.mode("append").parquet(f"{self.root}/generations")

    def last_access(self) -> DataFrame:
        return last_access_global(total_logs_from_state(self.winners()))

    def used_columns(self) -> DataFrame:
        """Column usage per table family, from names mined when their rows were added."""
        return (self.winners()
                .select("dataset_id", "project_id", log_table_family(F.col("table_id")).alias("table_id"),
                        explode_names(F.col("column_names")).alias("column_name"), "last_run_date")
                .where(F.col("column_name").isNotNull())
                .groupBy("dataset_id", "project_id", "table_id", "column_name")
                .agg(F.max("last_run_date").alias("last_run_date")))


WINNERS_DDL = (
    "job_project string, user_email string, job_type string, last_run_date date, "
    "project_id string, dataset_id string, table_id string, query string, last_call bigint, "
    "start_time timestamp, job_id bigint"
)
