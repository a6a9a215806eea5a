"""Sources and sinks: scans of the inputs, clean loads, and report storage."""

from idlescope.sources.ingest import (
    Ingested,
    ingest_column_catalog,
    ingest_job_log,
    ingest_table_catalog,
)
from idlescope.sources.jobs_table import latest_job_versions, merge_job_log_delta
from idlescope.sources.reports import conform, read_report, write_report
from idlescope.sources.scans import (
    DEFAULT_LOCATIONS,
    list_datasets,
    read_column_catalog,
    read_datasets,
    read_job_log,
    read_projects,
    read_table,
    read_table_catalog,
    scan_column_catalog,
    scan_job_log,
    scan_job_log_per_project,
    scan_readable_sources,
    scan_table_catalog,
    union_scopes,
)

__all__ = [
    "DEFAULT_LOCATIONS", "Ingested", "conform", "ingest_column_catalog",
    "ingest_job_log", "ingest_table_catalog", "latest_job_versions",
    "list_datasets", "merge_job_log_delta", "read_column_catalog",
    "read_datasets", "read_job_log", "read_projects", "read_report",
    "read_table", "read_table_catalog", "scan_column_catalog", "scan_job_log",
    "scan_job_log_per_project", "scan_readable_sources", "scan_table_catalog",
    "union_scopes", "write_report",
]
