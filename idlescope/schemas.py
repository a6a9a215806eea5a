"""Declared schemas of the inputs and of the reports.

Inputs are read with these schemas rather than inferred ones, so a source
whose columns drift fails at read time instead of producing wrong reports.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TABLE_REF = _struct(
    ("project_id", StringType()),
    ("dataset_id", StringType()),
    ("table_id", StringType()),
)

# Raw job log export: one row per export of a job record.
JOB_LOG = _struct(
    ("job_id", LongType()),
    ("job_project", StringType()),
    ("user_email", StringType()),
    ("job_type", StringType()),
    ("statement_type", StringType()),
    ("state", StringType()),
    ("location", StringType()),
    ("creation_time", TimestampType()),
    ("start_time", TimestampType()),
    ("end_time", TimestampType()),
    ("export_time", TimestampType()),
    ("total_bytes_processed", LongType()),
    ("total_slot_ms", LongType()),
    ("error_reason", StringType()),
    ("cache_hit", BooleanType()),
    ("query", StringType()),
    ("referenced_tables", ArrayType(TABLE_REF, True)),
    ("destination_table", TABLE_REF),
)

# Table metadata snapshot; times are epoch milliseconds.
TABLE_CATALOG = _struct(
    ("project_id", StringType()),
    ("dataset_id", StringType()),
    ("table_id", StringType()),
    ("creation_time", LongType()),
    ("last_modified_time", LongType()),
    ("row_count", LongType()),
    ("size_bytes", LongType()),
    ("type", LongType()),
)

COLUMN_CATALOG = _struct(
    ("table_catalog", StringType()),
    ("table_schema", StringType()),
    ("table_name", StringType()),
    ("column_name", StringType()),
    ("ordinal_position", LongType()),
    ("data_type", StringType()),
    ("is_nullable", StringType()),
    ("is_partitioning_column", StringType()),
)

PROJECTS = _struct(
    ("project_id", StringType()),
    ("project_number", LongType()),
    ("display_name", StringType()),
    ("env_label", StringType()),
    ("created_at", TimestampType()),
)

DATASETS = _struct(
    ("catalog_name", StringType()),
    ("schema_name", StringType()),
    ("location", StringType()),
    ("creation_time", TimestampType()),
    ("description", StringType()),
)

# Size of each table at the start of each month.
TABLE_SIZES = _struct(
    ("project_id", StringType()),
    ("dataset_id", StringType()),
    ("table_id", StringType()),
    ("snapshot_date", DateType()),
    ("row_count", LongType()),
    ("size_bytes", LongType()),
)

# The schedule that started a job; a job without one was run ad hoc.
JOB_SCHEDULES = _struct(("job_id", LongType()), ("schedule_id", LongType()))

# The narrow inputs the audit itself works on.
JOBS = _struct(
    ("job_id", LongType()),
    ("job_project", StringType()),
    ("user_email", StringType()),
    ("job_type", StringType()),
    ("start_time", TimestampType()),
    ("query", StringType()),
    ("referenced_tables", ArrayType(TABLE_REF, True)),
)

TABLES = _struct(
    ("project_id", StringType()),
    ("dataset_id", StringType()),
    ("table_id", StringType()),
    ("type", LongType()),
    ("creation_time", LongType()),
    ("size_bytes", LongType()),
)

COLUMNS = _struct(
    ("table_catalog", StringType()),
    ("table_schema", StringType()),
    ("table_name", StringType()),
    ("column_name", StringType()),
)

# Reports.
TOTAL_LOGS = _struct(
    ("user_email", StringType()),
    ("job_type", StringType()),
    ("last_run_date", DateType()),
    ("project_id", StringType()),
    ("dataset_id", StringType()),
    ("table_id", StringType()),
    ("query", StringType()),
    ("last_call", LongType()),
)

UNUSED_TABLES = _struct(
    ("full_table", StringType()),
    ("last_modified_date", DateType()),
    ("severity_groups", StringType()),
    ("size_gb", DoubleType()),
    ("monthly_cost", DoubleType()),
    ("annual_cost", DoubleType()),
    ("last_called_by", StringType()),
    ("project_id", StringType()),
    ("dataset_id", StringType()),
    ("table_id", StringType()),
    ("type", StringType()),
    ("creation_date", DateType()),
)

USED_COLUMNS = _struct(
    ("dataset_id", StringType()),
    ("project_id", StringType()),
    ("table_id", StringType()),
    ("column_name", StringType()),
    ("last_run_date", DateType()),
)

UNUSED_COLUMNS = _struct(
    ("table_name", StringType()),
    ("column_name", StringType()),
    ("last_run_date", DateType()),
    ("severity_group", StringType()),
)

AUDIT_COUNTS = _struct(("report", StringType()), ("rows", LongType()))

REPORT_SCHEMAS = {
    "total_logs": TOTAL_LOGS,
    "unused_tables": UNUSED_TABLES,
    "used_columns": USED_COLUMNS,
    "unused_columns": UNUSED_COLUMNS,
}

__all__ = [
    "AUDIT_COUNTS", "COLUMNS", "COLUMN_CATALOG", "DATASETS", "JOBS", "JOB_LOG",
    "JOB_SCHEDULES", "PROJECTS", "REPORT_SCHEMAS", "TABLES", "TABLE_CATALOG",
    "TABLE_REF", "TABLE_SIZES",
    "TOTAL_LOGS", "UNUSED_COLUMNS", "UNUSED_TABLES", "USED_COLUMNS",
]
