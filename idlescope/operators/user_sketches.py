"""How many users did a table have between any two dates? Answered without rereading the job log.

For each table and day a HyperLogLog sketch of the accounts is stored. Sketches
of several days merge into one that counts an account once. A sketch has a
fixed largest size, however many accounts it saw, and is exact while they are few.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idlescope import TABLE_KEY
from idlescope.functions.dates import utc_date

# 2^14 registers: a standard error of 0.8 %, in at most 16 KB.
LOG2_REGISTERS = 14
STORED = "project_id string, dataset_id string, table_id string, day date, users binary"


class UserSketches:
    """Stored sketches that job logs are added to.

    Adding a row twice changes no count, so exports may overlap, come late or be
    added again after a failure.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def add(self, job_log: DataFrame) -> None:
        """Adds the users of every table and day in a job log; what is stored already stays as it is."""
        uses = (job_log.where(F.col("start_time").isNotNull())
                .select("user_email", utc_date(F.col("start_time")).alias("day"), F.inline("referenced_tables")))
        (uses.groupBy(*TABLE_KEY, "day").agg(F.hll_sketch_agg("user_email", LOG2_REGISTERS).alias("users"))
         .write.mode("append").partitionBy("day").parquet(self.path))

    def users_in(self, periods: Iterable[tuple[date, date]]) -> DataFrame:
        """Estimated number of users per period (first and last date, both included) and table that had any."""
        asked = self.spark.createDataFrame(list(periods), "first_date date, last_date date").distinct()
        days = asked.select("first_date", "last_date", F.explode(F.sequence("first_date", "last_date")).alias("day"))
        try:
            stored = self.spark.read.schema(STORED).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            stored = self.spark.createDataFrame([], STORED)
        return (stored.join(days, "day").groupBy("first_date", "last_date", *TABLE_KEY)
                .agg(F.hll_sketch_estimate(F.hll_union_agg("users")).cast("double").alias("users")))
