"""Named inputs of an audit run, read from one folder.

A folder holds one table per input (``job_log``, ``job_log_delta``,
``table_catalog``, ``column_catalog``, ``projects``, ``datasets``,
``table_sizes``, ``job_schedules``) as ``<name>.parquet`` files or folders. Each is read lazily with its declared
schema.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from idlescope import schemas
from idlescope.sources.scans import read_table


class AuditInputs:
    def __init__(self, spark: SparkSession, base_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")
        self.fmt = fmt

    def path(self, name: str) -> str:
        return f"{self.base_dir}/{name}.{self.fmt}"

    def _read(self, name, schema) -> DataFrame:
        return read_table(self.spark, self.path(name), schema, self.fmt)

    @cached_property
    def job_log(self) -> DataFrame:
        return self._read("job_log", schemas.JOB_LOG)

    @cached_property
    def job_log_delta(self) -> DataFrame:
        return self._read("job_log_delta", schemas.JOB_LOG)

    @cached_property
    def table_catalog(self) -> DataFrame:
        return self._read("table_catalog", schemas.TABLE_CATALOG)

    @cached_property
    def column_catalog(self) -> DataFrame:
        return self._read("column_catalog", schemas.COLUMN_CATALOG)

    @cached_property
    def projects(self) -> DataFrame:
        return self._read("projects", schemas.PROJECTS)

    @cached_property
    def datasets(self) -> DataFrame:
        return self._read("datasets", schemas.DATASETS)

    @cached_property
    def table_sizes(self) -> DataFrame:
        return self._read("table_sizes", schemas.TABLE_SIZES)

    @cached_property
    def job_schedules(self) -> DataFrame:
        return self._read("job_schedules", schemas.JOB_SCHEDULES)
