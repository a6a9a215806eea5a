"""The audit entry point: build total_logs, then the selected reports.

Reports are written in dependency order and each later stage reads the stored
report before it, as a data team would chain scheduled tables. Every report
replaces its target whole, and each run recomputes from the inputs, so
running the audit again after a stop part-way through, or after a success,
leaves exactly the reports of one clean run.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from idlescope import schemas
from idlescope.functions.costs import validate_discount
from idlescope.plans.params import audit_date, validate_checks
from idlescope.plans.reports import total_logs_from_log, unused_columns, unused_tables, used_columns
from idlescope.sources.reports import read_report, write_report
from idlescope.sources.scans import (
    DEFAULT_LOCATIONS,
    narrow_to_datasets,
    scan_column_catalog,
    scan_readable_sources,
    scan_table_catalog,
)


def report_path(output_dir: str, report: str) -> str:
    return f"{output_dir.rstrip('/')}/{report}"


def usage_audit(spark: SparkSession, job_log: DataFrame, table_catalog: DataFrame,
                column_catalog: DataFrame, output_dir: str,
                checks: Iterable[str] | str = ("unused_tables", "unused_columns"),
                as_of: date | None = None, discount: float = 0.0,
                locations: Sequence[str] | None = DEFAULT_LOCATIONS,
                datasets: DataFrame | None = None) -> DataFrame:
    """Write total_logs and the reports of the selected checks under
    ``output_dir``; return one row per report written with its row count.

    Checks and discount are validated before anything is written. With
    ``datasets`` (project_id, dataset_id) only their tables and columns are
    reported; the job log is read whole, so a use from anywhere still counts.
    """
    chosen = validate_checks(checks)
    discount = validate_discount(discount)
    if as_of is None and chosen:
        as_of = audit_date(job_log)

    if datasets is not None:
        table_catalog = narrow_to_datasets(table_catalog, datasets)
        column_catalog = narrow_to_datasets(column_catalog, datasets, "table_catalog", "table_schema")

    written: list[str] = []

    def store(name: str, df: DataFrame) -> DataFrame:
        path = report_path(output_dir, name)
        write_report(df, path, schemas.REPORT_SCHEMAS[name])
        written.append(name)
        return read_report(spark, path, schemas.REPORT_SCHEMAS[name])

    stored_logs = store("total_logs", total_logs_from_log(job_log, locations))
    if "unused_tables" in chosen:
        store("unused_tables", unused_tables(scan_table_catalog(table_catalog), stored_logs,
                                             as_of, discount))
    if "unused_columns" in chosen:
        stored_used = store("used_columns", used_columns(stored_logs))
        store("unused_columns", unused_columns(scan_column_catalog(column_catalog),
                                               stored_used, as_of))

    counts = [(name, read_report(spark, report_path(output_dir, name)).count())
              for name in written]
    return spark.createDataFrame(counts, schemas.AUDIT_COUNTS)


def organization_audit(spark: SparkSession, sources: Sequence[str], table_catalog: DataFrame | None,
                       output_dir: str, table_prefix: str = "", as_of: date | None = None,
                       discount: float = 0.0,
                       locations: Sequence[str] | None = DEFAULT_LOCATIONS,
                       column_catalog: DataFrame | None = None, fmt: str = "parquet") -> DataFrame:
    """Audit several job logs together and store the reports as named tables.

    A source that cannot be read is skipped. Tables and columns used only from
    there look unused, so the result tells which sources were read: one row each
    with source, readable and rows. ``total_logs`` is always stored,
    ``unused_tables`` with a table catalog, ``used_columns`` and
    ``unused_columns`` with a column catalog. With ``table_prefix`` before their
    names they replace earlier tables; their files lie under ``output_dir``, a
    new folder for each run.
    """
    discount = validate_discount(discount)
    job_log, status = scan_readable_sources(spark, sources, fmt=fmt)
    as_of = as_of or audit_date(job_log)

    def store(name: str, df: DataFrame) -> DataFrame:
        schema = schemas.REPORT_SCHEMAS[name]
        write_report(df, f"{table_prefix}{name}", schema, as_table=True,
                     location=report_path(output_dir, name))
        return read_report(spark, f"{table_prefix}{name}", schema, as_table=True)

    stored_logs = store("total_logs", total_logs_from_log(job_log, locations))
    if table_catalog is not None:
        store("unused_tables", unused_tables(scan_table_catalog(table_catalog), stored_logs, as_of, discount))
    if column_catalog is not None:
        stored_used = store("used_columns", used_columns(stored_logs))
        store("unused_columns", unused_columns(scan_column_catalog(column_catalog), stored_used, as_of))
    return status
