"""Session helpers: where a job may write its working tables.

Intermediate tables, streaming checkpoints and job outputs that a caller did
not place go under the checkpoint directory the cluster names
(``spark.checkpoint.dir``), which is shared storage on a real cluster. Only a
local session without one gets a directory of its own.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory; set one only for a local session."""
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so "
            "working tables survive the loss of an executor")
    local_root = tempfile.mkdtemp(prefix="idlescope-checkpoints-")
    spark.sparkContext.setCheckpointDir(local_root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder path under the checkpoint directory."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` over all shuffle partitions, for a join that makes far more rows than it reads.

    Spark sizes tasks by what they read and would leave such a join to a few.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
