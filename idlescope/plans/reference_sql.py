"""Reference SQL (DuckDB) for the reports, over the input tables as views.

Each statement restates a report's rules in plain SQL, step by step, with
the row-by-row column chain rather than the pre-aggregated plan the library
runs, so comparing the two checks the optimisations too. The audit date is
the day after the newest job start, as in the library's default, and the
discount is 0.
"""

from idlescope.functions.mining import duckdb_column_refs

AS_OF = "(SELECT max(CAST(timezone('UTC', start_time) AS DATE)) + 1 FROM job_log)"

UTC_START_DATE = "CAST(timezone('UTC', start_time) AS DATE)"

LOG_FAMILY = r"regexp_replace({col}, '_[0-9]{{1,10}}.*|_\*', '', 'g')"
DATE_SUFFIX = "regexp_replace({col}, '_[0-9]{{8}}', '', 'g')"

# The newest referencing job per job project and table (US region).
PER_PROJECT_WINNERS_CTE = f"""
refs AS (
    SELECT j.job_id, j.job_project, j.user_email, j.job_type, j.query, j.start_time,
           CAST(timezone('UTC', j.start_time) AS DATE) AS last_run_date,
           r.project_id, r.dataset_id, r.table_id
    FROM job_log j, UNNEST(j.referenced_tables) AS t(r)
    WHERE j.query IS NOT NULL AND j.location IN ('US')
),
winners AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY job_project, project_id, dataset_id, table_id
            ORDER BY start_time DESC NULLS LAST, job_id DESC) AS rn
        FROM refs)
    WHERE rn = 1
),
total_logs AS (
    SELECT user_email, job_type, last_run_date, project_id, dataset_id, table_id, query,
           CAST(1 AS BIGINT) AS last_call
    FROM winners
)"""

TOTAL_LOGS = f"WITH {PER_PROJECT_WINNERS_CTE}\nSELECT * FROM total_logs"

LAST_ACCESS_PER_PROJECT = f"""WITH {PER_PROJECT_WINNERS_CTE}
SELECT job_project, user_email, job_type, last_run_date, project_id, dataset_id, table_id,
       query, CAST(1 AS BIGINT) AS last_call
FROM winners"""

LAST_ACCESS_PART = """
last_access AS (
    SELECT project_id, dataset_id, table_id, last_run_date, user_email, job_type, query
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY project_id, dataset_id, table_id
            ORDER BY last_run_date DESC NULLS LAST, user_email ASC NULLS LAST,
                     query ASC NULLS LAST, job_type ASC NULLS LAST) AS rn
        FROM total_logs)
    WHERE rn = 1
)"""

LAST_ACCESS_GLOBAL_CTE = f"{PER_PROJECT_WINNERS_CTE},{LAST_ACCESS_PART}"

LAST_ACCESS_GLOBAL = f"WITH {LAST_ACCESS_GLOBAL_CTE}\nSELECT * FROM last_access"

TABLES_PART = f"""
catalog AS (
    SELECT DISTINCT project_id, dataset_id, table_id, type, creation_time, size_bytes
    FROM table_catalog
),
with_access AS (
    SELECT c.project_id, c.dataset_id, c.table_id, c.type, c.creation_time, c.size_bytes,
           a.last_run_date, a.user_email AS last_called_by,
           CAST(epoch_ms(c.creation_time) AS DATE) AS creation_date
    FROM catalog c
    LEFT JOIN last_access a
      ON c.project_id = a.project_id AND c.dataset_id = a.dataset_id
     AND c.table_id = a.table_id
),
classified AS (
    SELECT *,
        CASE
            WHEN last_run_date = creation_date AND last_run_date < {AS_OF} - 30
                THEN 'never used'
            WHEN last_run_date IS NULL AND creation_date <= {AS_OF} - 180
                THEN '6 months unused'
            WHEN last_run_date < {AS_OF} - 90 AND last_run_date >= {AS_OF} - 180
                THEN '3 months unused'
        END AS severity_groups
    FROM with_access
)"""

TABLES_WITH_ACCESS_CTE = f"{LAST_ACCESS_GLOBAL_CTE},{TABLES_PART}"

TABLES_WITH_LAST_ACCESS = f"""WITH {TABLES_WITH_ACCESS_CTE}
SELECT project_id, dataset_id, table_id, type, creation_time, size_bytes, last_run_date,
       last_called_by
FROM with_access"""

CLASSIFY_TABLES = f"""WITH {TABLES_WITH_ACCESS_CTE}
SELECT project_id, dataset_id, table_id, creation_date, last_run_date, severity_groups
FROM classified"""

FLAGGED_TABLES = CLASSIFY_TABLES + "\nWHERE severity_groups IS NOT NULL"

LAST_RUN_OR_SENTINEL = f"""WITH {TABLES_WITH_ACCESS_CTE}
SELECT project_id, dataset_id, table_id,
       coalesce(last_run_date, DATE '1980-01-11') AS last_modified_date
FROM with_access"""

AGE_CUTOFFS = f"""WITH {TABLES_WITH_ACCESS_CTE}
SELECT project_id, dataset_id, table_id, {AS_OF} AS as_of, {AS_OF} - 30 AS cutoff_30,
       {AS_OF} - 90 AS cutoff_90, {AS_OF} - 180 AS cutoff_180, creation_date,
       CAST({AS_OF} - creation_date AS INTEGER) AS creation_age_days, last_run_date,
       CAST({AS_OF} - last_run_date AS INTEGER) AS last_run_age_days
FROM with_access"""

UNUSED_TABLES_PART = """
unused_tables AS (
    SELECT project_id || '.' || dataset_id || '.' || table_id AS full_table,
           coalesce(last_run_date, DATE '1980-01-11') AS last_modified_date,
           severity_groups,
           round(size_bytes / 1e9, 0) AS size_gb,
           round(size_bytes / 1e9 * CAST(0.02 AS DOUBLE)) AS monthly_cost,
           round(size_bytes / 1e9 * CAST(1.0 AS DOUBLE) * CAST(0.02 AS DOUBLE)) * 12
               AS annual_cost,
           last_called_by, project_id, dataset_id, table_id,
           CASE type WHEN 1 THEN 'table' WHEN 2 THEN 'view' WHEN 3 THEN 'External' END
               AS type,
           creation_date
    FROM classified
    WHERE severity_groups IS NOT NULL
)"""

UNUSED_TABLES_CTE = f"{TABLES_WITH_ACCESS_CTE},{UNUSED_TABLES_PART}"

UNUSED_TABLES = f"WITH {UNUSED_TABLES_CTE}\nSELECT * FROM unused_tables"

IDLE_COST_BY_PROJECT = f"""WITH {UNUSED_TABLES_CTE}
SELECT project_id, severity_groups, count(*) AS tables, sum(size_gb) AS size_gb,
       sum(monthly_cost) AS monthly_cost, sum(annual_cost) AS annual_cost
FROM unused_tables
GROUP BY project_id, severity_groups"""

IDLE_TABLES_BY_OWNER = f"""WITH {UNUSED_TABLES_CTE}
SELECT last_called_by AS owner, count(*) AS tables,
       count(*) FILTER (WHERE severity_groups = 'never used') AS never_used,
       count(*) FILTER (WHERE severity_groups = '3 months unused') AS three_months_unused,
       count(*) FILTER (WHERE severity_groups = '6 months unused') AS six_months_unused,
       sum(size_gb) AS size_gb, sum(annual_cost) AS annual_cost
FROM unused_tables
GROUP BY last_called_by"""

DATASET_IDLE_SUMMARY = f"""WITH {UNUSED_TABLES_CTE},
per_dataset AS (
    SELECT project_id, dataset_id, count(*) AS tables, sum(size_bytes) AS size_bytes
    FROM catalog GROUP BY project_id, dataset_id
),
idle AS (
    SELECT project_id, dataset_id, count(*) AS idle_tables, sum(size_gb) AS idle_size_gb,
           sum(annual_cost) AS idle_annual_cost
    FROM unused_tables GROUP BY project_id, dataset_id
)
SELECT d.project_id, d.dataset_id, d.tables, d.size_bytes,
       coalesce(i.idle_tables, 0) AS idle_tables,
       coalesce(i.idle_size_gb, 0) AS idle_size_gb,
       coalesce(i.idle_annual_cost, 0) AS idle_annual_cost
FROM per_dataset d
LEFT JOIN idle i ON d.project_id = i.project_id AND d.dataset_id = i.dataset_id"""

ATTRIBUTED_PART = f"""
attributed AS (
    SELECT project_id, dataset_id, {LOG_FAMILY.format(col='table_id')} AS table_id,
           unnest({duckdb_column_refs('query')}) AS column_name, last_run_date
    FROM total_logs
),
used_columns AS (
    SELECT dataset_id, project_id, table_id, column_name, max(last_run_date) AS last_run_date
    FROM attributed
    GROUP BY project_id, dataset_id, table_id, column_name
)"""

ATTRIBUTED_CTE = f"{PER_PROJECT_WINNERS_CTE},{ATTRIBUTED_PART}"

ATTRIBUTE_COLUMNS = f"WITH {ATTRIBUTED_CTE}\nSELECT * FROM attributed"

USED_COLUMNS = f"WITH {ATTRIBUTED_CTE}\nSELECT * FROM used_columns"

COLUMN_LAST_USE = f"""WITH {ATTRIBUTED_CTE}
SELECT project_id || '.' || dataset_id || '.' || table_id AS table_name,
       project_id, dataset_id, table_id, column_name, max(last_run_date) AS last_run_date
FROM used_columns
GROUP BY ALL"""

COLUMN_CHAIN_PART = f"""
catalog_columns AS (
    SELECT DISTINCT table_catalog || '.' || table_schema || '.' || table_name AS table_name,
           {DATE_SUFFIX.format(col='table_name')} AS table_id, column_name
    FROM column_catalog
),
paired AS (
    SELECT c.table_name, c.table_id, c.column_name,
           u.project_id AS usage_project_id, u.dataset_id AS usage_dataset_id,
           u.last_run_date, u.column_name IS NOT NULL AS matched
    FROM catalog_columns c
    LEFT JOIN used_columns u ON c.column_name = u.column_name AND c.table_id = u.table_id
),
classified_columns AS (
    SELECT table_name, table_id, column_name, usage_project_id, usage_dataset_id,
           last_run_date,
           CASE
               WHEN NOT matched THEN 'more than 6'
               WHEN last_run_date < {AS_OF} - 90 THEN 'bet.3 and 6 m'
               ELSE 'used in last 3 m'
           END AS severity_group
    FROM paired
),
stale AS (
    SELECT * FROM classified_columns WHERE severity_group <> 'used in last 3 m'
),
latest_stale AS (
    SELECT table_name, table_id, column_name, last_run_date, severity_group
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY table_name, column_name
            ORDER BY last_run_date DESC NULLS LAST) AS rn
        FROM stale)
    WHERE rn = 1
),
unused_columns AS (
    SELECT DISTINCT {DATE_SUFFIX.format(col='table_name')} AS table_name, column_name,
           last_run_date, severity_group
    FROM latest_stale
)"""

COLUMN_CHAIN_CTE = f"{ATTRIBUTED_CTE},{COLUMN_CHAIN_PART}"

COLUMNS_WITH_LAST_USE = f"WITH {COLUMN_CHAIN_CTE}\nSELECT * FROM paired"
CLASSIFY_COLUMNS = f"WITH {COLUMN_CHAIN_CTE}\nSELECT * FROM classified_columns"
STALE_COLUMNS = f"WITH {COLUMN_CHAIN_CTE}\nSELECT * FROM stale"
LATEST_STALE_COLUMN = f"WITH {COLUMN_CHAIN_CTE}\nSELECT * FROM latest_stale"
UNUSED_COLUMNS = f"WITH {COLUMN_CHAIN_CTE}\nSELECT * FROM unused_columns"

UNUSED_COLUMN_COUNTS = f"""WITH {COLUMN_CHAIN_CTE}
SELECT table_name, count(*) AS columns,
       count(*) FILTER (WHERE severity_group = 'more than 6') AS more_than_6,
       count(*) FILTER (WHERE severity_group = 'bet.3 and 6 m') AS bet_3_and_6
FROM unused_columns
GROUP BY table_name"""

USAGE_AUDIT = f"""WITH {PER_PROJECT_WINNERS_CTE},{LAST_ACCESS_PART},{TABLES_PART},
{UNUSED_TABLES_PART},{ATTRIBUTED_PART},{COLUMN_CHAIN_PART}
SELECT 'total_logs' AS report, count(*) AS rows FROM total_logs
UNION ALL SELECT 'unused_tables', count(*) FROM unused_tables
UNION ALL SELECT 'used_columns', count(*) FROM used_columns
UNION ALL SELECT 'unused_columns', count(*) FROM unused_columns"""

USED_COLUMNS_FULL_LOG = f"""WITH credited AS (
    SELECT DISTINCT j.job_id, CAST(timezone('UTC', j.start_time) AS DATE) AS last_run_date,
           r.project_id, r.dataset_id, {LOG_FAMILY.format(col='r.table_id')} AS table_id,
           j.query
    FROM job_log j, UNNEST(j.referenced_tables) AS t(r)
    WHERE j.query IS NOT NULL AND j.location IN ('US')
),
named AS (
    SELECT job_id, last_run_date, project_id, dataset_id, table_id,
           unnest({duckdb_column_refs('query')}) AS column_name
    FROM credited
)
SELECT dataset_id, project_id, table_id, column_name, max(last_run_date) AS last_run_date,
       count(DISTINCT job_id) AS jobs
FROM named
GROUP BY project_id, dataset_id, table_id, column_name"""

UNUSED_TABLE_FAMILIES = f"""WITH {PER_PROJECT_WINNERS_CTE},
catalog AS (
    SELECT DISTINCT project_id, dataset_id, table_id, size_bytes, creation_time
    FROM table_catalog
),
counted AS (
    SELECT c.project_id, c.dataset_id, c.table_id, max(t.last_run_date) AS last_run_date
    FROM catalog c JOIN total_logs t
      ON c.project_id = t.project_id AND c.dataset_id = t.dataset_id
     AND (c.table_id = t.table_id
          OR (t.table_id LIKE '%*'
              AND starts_with(c.table_id, left(t.table_id, length(t.table_id) - 1))))
    GROUP BY ALL
)
SELECT c.project_id, c.dataset_id, {DATE_SUFFIX.format(col='c.table_id')} AS family,
       count(*) AS tables, sum(c.size_bytes) AS size_bytes,
       min(CAST(epoch_ms(c.creation_time) AS DATE)) AS creation_date,
       max(k.last_run_date) AS last_run_date,
       CAST({AS_OF} - max(k.last_run_date) AS INTEGER) AS idle_days
FROM catalog c
LEFT JOIN counted k
  ON c.project_id = k.project_id AND c.dataset_id = k.dataset_id AND c.table_id = k.table_id
GROUP BY 1, 2, 3"""

# The log and its delta export together: what incremental and streaming
# maintenance must converge to.
TOTAL_LOGS_WITH_DELTA = TOTAL_LOGS.replace(
    "FROM job_log j,", "FROM (SELECT * FROM job_log UNION ALL SELECT * FROM job_log_delta) j,")

SINGLE_USER_COLUMNS = f"""WITH credited AS (
    SELECT DISTINCT j.job_id, j.user_email,
           CAST(timezone('UTC', j.start_time) AS DATE) AS last_run_date,
           r.project_id, r.dataset_id, {LOG_FAMILY.format(col='r.table_id')} AS table_id,
           j.query
    FROM job_log j, UNNEST(j.referenced_tables) AS t(r)
    WHERE j.query IS NOT NULL AND j.location IN ('US')
),
named AS (
    SELECT job_id, user_email, last_run_date, project_id, dataset_id, table_id,
           unnest({duckdb_column_refs('query')}) AS column_name
    FROM credited
),
per_column AS (
    SELECT dataset_id, project_id, table_id, column_name,
           count(DISTINCT user_email) AS users, max(user_email) AS user_email,
           count(DISTINCT job_id) AS jobs, max(last_run_date) AS last_run_date
    FROM named
    GROUP BY project_id, dataset_id, table_id, column_name
)
SELECT dataset_id, project_id, table_id, column_name, user_email, jobs, last_run_date
FROM per_column WHERE users = 1"""

SHARD_RETENTION = f"""WITH catalog AS (
    SELECT DISTINCT project_id, dataset_id, table_id, size_bytes FROM table_catalog
),
shards AS (
    SELECT *, regexp_extract(table_id, '_([0-9]{{8}})(?:_|$)', 1) AS shard,
           {DATE_SUFFIX.format(col='table_id')} AS family
    FROM catalog
),
refs AS (
    SELECT j.job_id, r.project_id, r.dataset_id, r.table_id
    FROM job_log j, UNNEST(j.referenced_tables) AS t(r)
),
read AS (SELECT DISTINCT project_id, dataset_id, table_id FROM refs),
marked AS (
    SELECT s.*, EXISTS (
        SELECT 1 FROM read r
        WHERE s.project_id = r.project_id AND s.dataset_id = r.dataset_id
          AND (s.table_id = r.table_id
               OR r.table_id LIKE '%*' AND starts_with(s.table_id, left(r.table_id, -1)))) AS is_read
    FROM shards s
    WHERE s.shard <> ''
),
per_family AS (
    SELECT project_id, dataset_id, family, count(*) AS shards, sum(size_bytes) AS size_bytes,
           min(shard) AS oldest_shard, max(shard) AS newest_shard,
           count(*) FILTER (WHERE is_read) AS read_shards,
           min(shard) FILTER (WHERE is_read) AS oldest_read_shard
    FROM marked
    GROUP BY project_id, dataset_id, family
),
unread AS (
    SELECT m.project_id, m.dataset_id, m.family, count(*) AS n, sum(m.size_bytes) AS b
    FROM marked m
    JOIN per_family p
      ON m.project_id = p.project_id AND m.dataset_id = p.dataset_id AND m.family = p.family
    WHERE p.oldest_read_shard IS NULL OR m.shard < p.oldest_read_shard
    GROUP BY m.project_id, m.dataset_id, m.family
),
wild AS (
    SELECT project_id, dataset_id,
           regexp_replace({LOG_FAMILY.format(col='table_id')}, '\\*$', '') AS family,
           count(DISTINCT job_id) AS wildcard_jobs
    FROM refs WHERE table_id LIKE '%*'
    GROUP BY 1, 2, 3
)
SELECT p.project_id, p.dataset_id, p.family, p.shards, p.size_bytes, p.oldest_shard,
       p.newest_shard, p.read_shards, p.oldest_read_shard,
       coalesce(u.n, 0) AS unread_old_shards, u.b AS unread_old_bytes,
       coalesce(w.wildcard_jobs, 0) AS wildcard_jobs
FROM per_family p
LEFT JOIN unread u
  ON p.project_id = u.project_id AND p.dataset_id = u.dataset_id AND p.family = u.family
LEFT JOIN wild w
  ON p.project_id = w.project_id AND p.dataset_id = w.dataset_id AND p.family = w.family"""

IDLE_REFRESH_COST = f"""WITH writes AS (
    SELECT destination_table.project_id AS project_id,
           destination_table.dataset_id AS dataset_id,
           destination_table.table_id AS table_id, job_id,
           max(CAST(timezone('UTC', start_time) AS DATE)) AS run_date,
           max(total_bytes_processed) AS b, max(total_slot_ms) AS s
    FROM job_log
    WHERE state = 'DONE' AND error_reason IS NULL AND destination_table IS NOT NULL
      AND NOT coalesce(starts_with(destination_table.dataset_id, '_'), true)
    GROUP BY 1, 2, 3, 4
),
per_table AS (
    SELECT project_id, dataset_id, table_id,
           count(*) FILTER (WHERE run_date >= {AS_OF} - 90) AS refresh_jobs,
           sum(b) FILTER (WHERE run_date >= {AS_OF} - 90) AS bytes_processed,
           sum(s) FILTER (WHERE run_date >= {AS_OF} - 90) AS slot_ms,
           max(run_date) AS last_refresh_date
    FROM writes GROUP BY 1, 2, 3
    HAVING count(*) FILTER (WHERE run_date >= {AS_OF} - 90) > 0
),
reads AS (
    SELECT r.project_id, r.dataset_id, r.table_id,
           max(CAST(timezone('UTC', j.start_time) AS DATE)) AS last_read_date
    FROM job_log j, UNNEST(j.referenced_tables) AS t(r)
    WHERE NOT coalesce(r.project_id = j.destination_table.project_id
                       AND r.dataset_id = j.destination_table.dataset_id
                       AND r.table_id = j.destination_table.table_id, false)
    GROUP BY 1, 2, 3
),
catalog AS (
    SELECT project_id, dataset_id, table_id, max(size_bytes) AS size_bytes
    FROM table_catalog GROUP BY 1, 2, 3
),
table_reads AS (
    SELECT c.project_id, c.dataset_id, c.table_id, max(r.last_read_date) AS last_read_date
    FROM catalog c
    JOIN reads r ON c.project_id = r.project_id AND c.dataset_id = r.dataset_id
     AND (c.table_id = r.table_id
          OR r.table_id LIKE '%*' AND starts_with(c.table_id, left(r.table_id, -1)))
    GROUP BY 1, 2, 3
)
SELECT c.project_id, c.dataset_id, c.table_id, c.size_bytes, p.refresh_jobs,
       p.bytes_processed, p.slot_ms, p.last_refresh_date, r.last_read_date
FROM catalog c
JOIN per_table p
  ON c.project_id = p.project_id AND c.dataset_id = p.dataset_id AND c.table_id = p.table_id
LEFT JOIN table_reads r
  ON c.project_id = r.project_id AND c.dataset_id = r.dataset_id AND c.table_id = r.table_id
WHERE r.last_read_date IS NULL OR r.last_read_date < {AS_OF} - 90"""
