"""Reference SQL (DuckDB) for the single-step operators and scalar columns."""

from idlescope.functions.mining import duckdb_column_refs

UTC_START_DATE = "CAST(timezone('UTC', start_time) AS DATE)"

QUERY_JOBS = f"""
SELECT job_id, job_project, user_email, job_type, {UTC_START_DATE} AS last_run_date, query,
       referenced_tables
FROM job_log WHERE query IS NOT NULL"""

TABLE_REFERENCES = """
SELECT j.job_id, j.job_project, j.user_email, j.job_type, j.query,
       CAST(timezone('UTC', j.start_time) AS DATE) AS last_run_date,
       r.project_id, r.dataset_id, r.table_id
FROM job_log j, UNNEST(j.referenced_tables) AS t(r)
WHERE j.query IS NOT NULL"""

DISTINCT_CATALOG = """(
    SELECT DISTINCT project_id, dataset_id, table_id, type, creation_time, size_bytes
    FROM table_catalog)"""

TABLE_STORAGE = f"""
SELECT project_id, dataset_id, table_id, size_bytes AS bytes FROM {DISTINCT_CATALOG}"""

QUALIFIED_NAME = f"""
SELECT project_id, dataset_id, table_id,
       project_id || '.' || dataset_id || '.' || table_id AS full_table
FROM {DISTINCT_CATALOG}"""

CREATION_DATE = f"""
SELECT project_id, dataset_id, table_id, creation_time,
       CAST(epoch_ms(creation_time) AS DATE) AS creation_date
FROM {DISTINCT_CATALOG}"""

TABLE_TYPE_LABEL = f"""
SELECT project_id, dataset_id, table_id, type,
       CASE type WHEN 1 THEN 'table' WHEN 2 THEN 'view' WHEN 3 THEN 'External' END
           AS type_label
FROM {DISTINCT_CATALOG}"""

SIZE_GB = f"""
SELECT project_id, dataset_id, table_id, size_bytes, round(size_bytes / 1e9, 0) AS size_gb
FROM {DISTINCT_CATALOG}"""

MONTHLY_COST = f"""
SELECT project_id, dataset_id, table_id, size_bytes,
       round(size_bytes / 1e9 * CAST(0.02 AS DOUBLE)) AS monthly_cost
FROM {DISTINCT_CATALOG}"""

ANNUAL_COST = f"""
SELECT project_id, dataset_id, table_id, size_bytes,
       round(size_bytes / 1e9 * CAST(1.0 AS DOUBLE) * CAST(0.02 AS DOUBLE)) * 12 AS annual_cost
FROM {DISTINCT_CATALOG}"""

RUN_DATE = f"""
SELECT job_id, export_time, start_time, {UTC_START_DATE} AS run_date FROM job_log"""

LOG_TABLE_FAMILY = r"""
SELECT table_id, regexp_replace(table_id, '_[0-9]{1,10}.*|_\*', '', 'g') AS family
FROM (SELECT DISTINCT r.table_id FROM job_log j, UNNEST(j.referenced_tables) AS t(r))"""

STRIP_DATE_SUFFIX = """
SELECT table_name, regexp_replace(table_name, '_[0-9]{8}', '', 'g') AS family
FROM (SELECT DISTINCT table_name FROM column_catalog)"""

MINE_COLUMN_REFS = f"""
SELECT query, {duckdb_column_refs('query')} AS column_names
FROM (SELECT DISTINCT query FROM job_log WHERE query IS NOT NULL)"""

DISTINCT_COLUMNS = """
SELECT table_catalog || '.' || table_schema || '.' || table_name AS table_name,
       table_catalog AS project_id, table_schema AS dataset_id,
       regexp_replace(table_name, '_[0-9]{8}', '', 'g') AS table_id, column_name
FROM (SELECT DISTINCT table_catalog, table_schema, table_name, column_name
      FROM column_catalog)"""

REFERENCES = """(
    SELECT j.*, CAST(timezone('UTC', j.start_time) AS DATE) AS run_date, r.project_id,
           r.dataset_id, r.table_id
    FROM job_log j, UNNEST(j.referenced_tables) AS t(r))"""

TABLE_ACCESS_COUNTS = f"""
SELECT project_id, dataset_id, table_id, count(DISTINCT job_id) AS jobs,
       count(DISTINCT user_email) AS users, min(run_date) AS first_run_date,
       max(run_date) AS last_run_date
FROM {REFERENCES}
GROUP BY project_id, dataset_id, table_id"""

UNKNOWN_REFERENCED_TABLES = f"""
SELECT project_id, dataset_id, table_id, count(DISTINCT job_id) AS jobs,
       max(run_date) AS last_run_date
FROM {REFERENCES} x
WHERE NOT EXISTS (
    SELECT 1 FROM table_catalog c
    WHERE c.project_id = x.project_id AND c.dataset_id = x.dataset_id
      AND c.table_id = x.table_id)
GROUP BY project_id, dataset_id, table_id"""

APPROX_TOP_TABLES = """
WITH refs AS (SELECT r.* FROM job_log j, UNNEST(j.referenced_tables) AS t(r)),
counts AS (SELECT project_id, dataset_id, table_id, count(*) AS n FROM refs GROUP BY ALL)
SELECT project_id, dataset_id, table_id, n / (SELECT count(*) FROM refs) AS share
FROM counts
WHERE n / (SELECT count(*) FROM refs) >= 0.01"""

_QUALITY_FLAGS = r"""
WITH d AS (SELECT *, count(*) AS copies FROM job_log GROUP BY ALL),
unknown AS (
    SELECT DISTINCT d.job_id, d.export_time
    FROM d, UNNEST(d.referenced_tables) AS t(r)
    WHERE NOT EXISTS (
        SELECT 1 FROM table_catalog c
        WHERE c.project_id = r.project_id AND c.dataset_id = r.dataset_id
          AND c.table_id = r.table_id)
),
f AS (
    SELECT d.job_id, d.copies,
        d.copies > 1 AS repeated_row,
        d.export_time < max(d.export_time) OVER (PARTITION BY d.job_id) AS superseded_export,
        d.start_time IS NULL AS no_start_time,
        coalesce(d.job_type = 'QUERY'
                 AND (d.query IS NULL OR regexp_full_match(d.query, '[\s\pZ]*')), false)
            AS query_job_without_text,
        d.query IS NOT NULL AND (d.referenced_tables IS NULL OR len(d.referenced_tables) = 0)
            AS no_references,
        u.job_id IS NOT NULL AS reference_not_in_catalog,
        coalesce(d.end_time IS NOT NULL
                 AND d.export_time > d.end_time + INTERVAL 24 HOUR, false) AS late_export,
        d.error_reason IS NOT NULL AS failed_job
    FROM d LEFT JOIN unknown u ON d.job_id = u.job_id AND d.export_time = u.export_time
)"""

_QUALITY_CHECKS = ("repeated_row", "superseded_export", "no_start_time",
                   "query_job_without_text", "no_references", "reference_not_in_catalog",
                   "late_export", "failed_job")

JOB_LOG_QUALITY = _QUALITY_FLAGS + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS check, "
    f"CAST(coalesce(sum({'copies - 1' if name == 'repeated_row' else 'copies'}) "
    f"FILTER (WHERE {name}), 0) AS BIGINT) AS rows, "
    f"CAST(count(DISTINCT job_id) FILTER (WHERE {name}) AS BIGINT) AS jobs FROM f"
    for name in _QUALITY_CHECKS)

LINEAGE_CLOSURE = """
WITH RECURSIVE edges AS (
    SELECT DISTINCT r AS up, j.destination_table AS down
    FROM job_log j, UNNEST(j.referenced_tables) AS t(r)
    WHERE j.state = 'DONE' AND j.error_reason IS NULL AND j.destination_table IS NOT NULL
      AND NOT starts_with(j.destination_table.dataset_id, '_')
      AND r <> j.destination_table
),
paths(tbl, up, hops) AS (
    SELECT down, up, 1 FROM edges
    UNION
    SELECT p.tbl, e.up, p.hops + 1 FROM paths p JOIN edges e ON p.up = e.down
    WHERE p.hops < 64
)
SELECT tbl.project_id AS project_id, tbl.dataset_id AS dataset_id, tbl.table_id AS table_id,
       up.project_id AS up_project_id, up.dataset_id AS up_dataset_id,
       up.table_id AS up_table_id, CAST(min(hops) AS INTEGER) AS hops
FROM paths
WHERE tbl <> up
GROUP BY tbl, up"""
