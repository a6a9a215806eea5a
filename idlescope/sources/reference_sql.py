"""Reference SQL (DuckDB) for the scans, loaders and job-table merge."""

from idlescope.plans.reference_sql import TOTAL_LOGS

SCAN_JOB_LOG = """
SELECT job_id, job_project, user_email, job_type, start_time, query, referenced_tables
FROM job_log
WHERE job_project IN (SELECT project_id FROM projects) AND location IN ('US')"""

# Stacking one scan per project gives the rows of one scan over all projects.
UNION_SCOPES = SCAN_JOB_LOG

SCAN_TABLE_CATALOG = """
SELECT project_id, dataset_id, table_id, type, creation_time, size_bytes FROM table_catalog"""

SCAN_COLUMN_CATALOG = """
SELECT table_catalog, table_schema, table_name, column_name FROM column_catalog"""

LIST_DATASETS = """
SELECT DISTINCT catalog_name AS project_id, schema_name AS dataset_id
FROM datasets
WHERE catalog_name IN (SELECT project_id FROM projects)"""

# A written report reads back as exactly the rows written.
WRITE_REPORT = TOTAL_LOGS
READ_REPORT = TOTAL_LOGS

LATEST_JOB_VERSIONS = """
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY export_time DESC) AS rn
    FROM job_log WHERE job_id IS NOT NULL)
WHERE rn = 1"""

MERGE_JOB_LOG_DELTA = f"""
WITH target AS ({LATEST_JOB_VERSIONS}),
candidates AS (
    SELECT *, 1 AS src FROM target
    UNION ALL
    SELECT *, 2 AS src FROM job_log_delta WHERE job_id IS NOT NULL
)
SELECT * EXCLUDE (src, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY export_time DESC, src DESC) AS rn
    FROM candidates)
WHERE rn = 1"""

INGEST_JOB_LOG = """
SELECT DISTINCT *, CAST(timezone('UTC', start_time) AS DATE) AS run_date
FROM job_log
WHERE job_id IS NOT NULL AND job_project IS NOT NULL AND user_email IS NOT NULL
  AND job_type IS NOT NULL AND state IS NOT NULL AND creation_time IS NOT NULL
  AND export_time IS NOT NULL AND state IN ('DONE', 'RUNNING', 'PENDING')
  AND (start_time IS NOT NULL OR state = 'PENDING')"""

INGEST_TABLE_CATALOG = """
SELECT DISTINCT *, CAST(epoch_ms(creation_time) AS DATE) AS creation_date,
       project_id || '.' || dataset_id || '.' || table_id AS full_table
FROM table_catalog
WHERE project_id IS NOT NULL AND dataset_id IS NOT NULL AND table_id IS NOT NULL
  AND creation_time IS NOT NULL AND type IS NOT NULL"""

INGEST_COLUMN_CATALOG = """
SELECT DISTINCT *, regexp_replace(table_name, '_[0-9]{8}', '', 'g') AS table_family,
       table_catalog || '.' || table_schema || '.' || table_name AS full_table
FROM column_catalog
WHERE table_catalog IS NOT NULL AND table_schema IS NOT NULL AND table_name IS NOT NULL
  AND column_name IS NOT NULL"""
