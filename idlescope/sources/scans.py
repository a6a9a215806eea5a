"""Reading the audit's inputs: the job log and the catalog snapshots.

Every read uses a declared schema. Narrowing to projects, regions or datasets
is an ordinary filter or semi join, so Spark pushes it into the scan; the
catalogs can be narrowed to audit fewer datasets, but the job log should not
be, since a table can be used from any project.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from idlescope import schemas

DEFAULT_LOCATIONS = ("US",)


def read_table(spark: SparkSession, path: str, schema: StructType,
               fmt: str = "parquet") -> DataFrame:
    """Read a table folder or file with a declared schema."""
    return spark.read.schema(schema).format(fmt).load(path)


def read_job_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, schemas.JOB_LOG, fmt)


def read_table_catalog(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, schemas.TABLE_CATALOG, fmt)


def read_column_catalog(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, schemas.COLUMN_CATALOG, fmt)


def read_projects(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, schemas.PROJECTS, fmt)


def read_datasets(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, schemas.DATASETS, fmt)


def _as_list(values: Iterable[str] | None) -> list[str] | None:
    if values is None:
        return None
    if isinstance(values, str):
        return [values]
    return list(values)


def scan_job_log(job_log: DataFrame, projects: DataFrame | Sequence[str] | None = None,
                 locations: Sequence[str] | None = DEFAULT_LOCATIONS) -> DataFrame:
    """Job log rows of the chosen job projects and regions, as the jobs input.

    ``projects`` is a list of project ids or a DataFrame with ``project_id``
    (every project of the organisation); ``None`` keeps every job project.
    Rows are neither validated nor deduplicated.
    """
    jobs = job_log
    locs = _as_list(locations)
    if locs is not None:
        jobs = jobs.where(F.col("location").isin(locs))
    if isinstance(projects, DataFrame):
        ids = projects.select(F.col("project_id").alias("job_project"))
        jobs = jobs.join(ids, "job_project", "left_semi")
    elif projects is not None:
        jobs = jobs.where(F.col("job_project").isin(_as_list(projects)))
    return jobs.select(*schemas.JOBS.fieldNames())


def scan_table_catalog(table_catalog: DataFrame) -> DataFrame:
    """The tables input: one row per catalog row, values unchanged."""
    return table_catalog.select(*schemas.TABLES.fieldNames())


def scan_column_catalog(column_catalog: DataFrame) -> DataFrame:
    """The columns input: one row per catalog row, values unchanged."""
    return column_catalog.select(*schemas.COLUMNS.fieldNames())


def list_datasets(datasets: DataFrame, projects: DataFrame,
                  scope: Iterable[str | tuple[str, str]] | None = None) -> DataFrame:
    """Projects and datasets an audit covers.

    A dataset counts when its project is a known project. ``scope`` narrows
    the result to project ids and/or ``(project_id, dataset_id)`` pairs.
    """
    found = (
        datasets.select(F.col("catalog_name").alias("project_id"),
                        F.col("schema_name").alias("dataset_id"))
        .join(projects.select("project_id"), "project_id", "left_semi")
        .distinct()
    )
    if scope is None:
        return found
    whole, pairs = [], []
    for item in scope:
        if isinstance(item, str):
            whole.append(item)
        else:
            project_id, dataset_id = item
            pairs.append((project_id, dataset_id))
    condition = F.lit(False)
    if whole:
        condition = condition | F.col("project_id").isin(whole)
    for project_id, dataset_id in pairs:
        condition = condition | ((F.col("project_id") == project_id)
                                 & (F.col("dataset_id") == dataset_id))
    return found.where(condition)


def narrow_to_datasets(catalog: DataFrame, scope: DataFrame,
                       project_col: str = "project_id",
                       dataset_col: str = "dataset_id") -> DataFrame:
    """Keep catalog rows of the datasets in ``scope`` (a list_datasets result)."""
    keys = scope.select(F.col("project_id").alias(project_col),
                        F.col("dataset_id").alias(dataset_col))
    return catalog.join(keys, [project_col, dataset_col], "left_semi")


def union_scopes(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack results by column name, keeping duplicates; missing columns are null."""
    frames = list(frames)
    if not frames:
        raise ValueError("union_scopes needs at least one DataFrame")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def scan_job_log_per_project(job_log: DataFrame, project_ids: Sequence[str],
                             locations: Sequence[str] | None = DEFAULT_LOCATIONS) -> DataFrame:
    """One scan per project, stacked: the same rows as one scan over all of them."""
    return union_scopes(scan_job_log(job_log, [p], locations) for p in project_ids)


def _rows_if_readable(frame: DataFrame) -> int | None:
    """Number of rows, or None if a value of any column can't be read. Other errors are raised."""
    values = F.xxhash64(*frame.columns)  # takes every column; a plain count would only open the files
    try:
        return frame.agg(F.count(F.lit(1)), F.max(values)).first()[0]
    except Py4JJavaError as error:
        if "FAILED_READ_FILE" in str(error) or "AccessControlException" in str(error):
            return None
        raise


def scan_readable_sources(spark: SparkSession, sources: Sequence[str],
                          schema: StructType = schemas.JOB_LOG,
                          fmt: str = "parquet") -> tuple[DataFrame, DataFrame]:
    """Read sources one by one; skip and report the ones that cannot be read.

    Returns ``(data, status)``: the union of the readable sources by column
    name, and one row per source with ``source``, ``readable`` and ``rows``
    (null when unreadable). A missing path, a file that is not a table, damaged
    data or a column of another type never fails the job, and is never dropped
    silently: it shows up in ``status`` so a report built on the rest can be
    read with that in mind. Each source is read whole once to find out.
    """
    readable, status = [], []
    for source in sources:
        try:
            frame = read_table(spark, source, schema, fmt)
            rows = _rows_if_readable(frame)
        except AnalysisException:  # no such path, or nothing that holds these columns
            rows = None
        if rows is not None:
            readable.append(frame)
        status.append((source, rows is not None, rows))
    status_df = spark.createDataFrame(status, "source string, readable boolean, rows bigint")
    if readable:
        data = union_scopes(readable)
    else:
        data = spark.createDataFrame([], schema)
    return data, status_df
