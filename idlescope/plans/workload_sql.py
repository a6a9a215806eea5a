"""DuckDB SQL of the workload reports, written row by row and day by day, to test them against."""

_NEWEST = "newest AS (SELECT DISTINCT ON (job_id) * FROM job_log ORDER BY job_id, export_time DESC)"

SCAN_SHARE = f"""WITH {_NEWEST},
refs AS (
    SELECT DISTINCT job_id, total_bytes_processed AS b, CAST(timezone('UTC', start_time) AS DATE) AS day,
           r.project_id, r.dataset_id, r.table_id
    FROM newest, UNNEST(referenced_tables) AS t(r)
    WHERE start_time IS NOT NULL AND total_bytes_processed IS NOT NULL
),
asked AS (SELECT DISTINCT project_id, dataset_id, table_id, day FROM refs),
matching AS (
    SELECT a.*, s.table_id AS found, arg_max(struct_pack(size := s.size_bytes), s.snapshot_date).size AS size_bytes
    FROM asked a JOIN table_sizes s
      ON s.project_id = a.project_id AND s.dataset_id = a.dataset_id AND s.snapshot_date <= a.day
     AND (s.table_id = a.table_id OR a.table_id LIKE '%*' AND starts_with(s.table_id, left(a.table_id, -1)))
    GROUP BY ALL
),
sized AS (SELECT project_id, dataset_id, table_id, day, sum(size_bytes) AS size_bytes FROM matching GROUP BY ALL)
SELECT r.job_id, r.project_id, r.dataset_id, r.table_id, CAST(s.size_bytes AS BIGINT) AS size_bytes,
       CASE WHEN count(s.size_bytes) OVER job = count(*) OVER job
            THEN CAST(r.b AS DOUBLE) / nullif(CAST(sum(s.size_bytes) OVER job AS DOUBLE), 0) END AS read_share
FROM refs r LEFT JOIN sized s USING (project_id, dataset_id, table_id, day)
WINDOW job AS (PARTITION BY r.job_id)"""

PEAK_JOBS = f"""WITH {_NEWEST},
ran AS (SELECT job_project, start_time, end_time FROM newest WHERE end_time > start_time),
busy AS (
    SELECT a.job_project, a.start_time AS instant, count(*) AS jobs
    FROM (SELECT DISTINCT job_project, start_time FROM ran) a
    JOIN ran b ON a.job_project = b.job_project AND b.start_time <= a.start_time AND b.end_time > a.start_time
    GROUP BY ALL
)
SELECT job_project, max(jobs) AS peak_jobs, min(instant) FILTER (WHERE jobs = most) AS peak_jobs_at
FROM (SELECT *, max(jobs) OVER (PARTITION BY job_project) AS most FROM busy) GROUP BY job_project"""

PEAK_SLOTS = f"""WITH {_NEWEST},
ran AS (
    SELECT job_project, start_time, end_time,
           coalesce(total_slot_ms, 0) * 1000.0 / (epoch_us(end_time) - epoch_us(start_time)) AS slots
    FROM newest WHERE end_time > start_time
)
SELECT job_project, max(slots) AS peak_slots FROM (
    SELECT a.job_project, a.start_time, sum(b.slots) AS slots
    FROM (SELECT DISTINCT job_project, start_time FROM ran) a
    JOIN ran b ON a.job_project = b.job_project AND b.start_time <= a.start_time AND b.end_time > a.start_time
    GROUP BY ALL
) GROUP BY job_project"""

WORK_SESSIONS = f"""WITH {_NEWEST},
ad_hoc AS (
    SELECT * FROM newest WHERE start_time IS NOT NULL AND job_id NOT IN (SELECT job_id FROM job_schedules)
),
marked AS (
    SELECT *, CASE WHEN start_time - lag(start_time) OVER (PARTITION BY user_email ORDER BY start_time, job_id)
                        < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
    FROM ad_hoc
),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY user_email ORDER BY start_time, job_id) AS sitting FROM marked),
read AS (
    SELECT user_email, sitting, count(DISTINCT r) AS tables
    FROM numbered, UNNEST(referenced_tables) AS t(r) GROUP BY ALL
)
SELECT n.user_email, min(start_time) AS first_start, max(start_time) AS last_start, count(*) AS jobs,
       coalesce(any_value(r.tables), 0) AS tables, CAST(coalesce(sum(total_bytes_processed), 0) AS BIGINT) AS bytes_processed
FROM numbered n LEFT JOIN read r ON n.user_email = r.user_email AND n.sitting = r.sitting
GROUP BY n.user_email, n.sitting"""

USAGE_BREAKS = """WITH uses AS (
    SELECT r.project_id, r.dataset_id, r.table_id, CAST(timezone('UTC', start_time) AS DATE) AS day, count(DISTINCT job_id) AS jobs
    FROM job_log, UNNEST(referenced_tables) AS t(r)
    WHERE CAST(timezone('UTC', start_time) AS DATE) < DATE '2024-07-01' GROUP BY ALL
),
firsts AS (SELECT project_id, dataset_id, table_id, min(day) AS first FROM uses GROUP BY ALL),
days AS (
    SELECT f.*, CAST(d AS DATE) AS day FROM firsts f, UNNEST(generate_series(first, DATE '2024-06-30', INTERVAL 1 DAY)) AS t(d)
),
filled AS (SELECT d.*, coalesce(u.jobs, 0) AS jobs FROM days d LEFT JOIN uses u USING (project_id, dataset_id, table_id, day)),
split AS (
    SELECT project_id, dataset_id, table_id, day,
           sum(jobs) OVER before AS n1, count(*) OVER before AS d1, sum(jobs) OVER rest AS n2, count(*) OVER rest AS d2
    FROM filled
    WINDOW before AS (PARTITION BY project_id, dataset_id, table_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           rest AS (PARTITION BY project_id, dataset_id, table_id ORDER BY day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
rated AS (
    SELECT project_id, dataset_id, table_id, day AS break_date, n1 / d1 AS rate_before, n2 / d2 AS rate_after,
           round(n1 * ln(n1 / d1) + CASE WHEN n2 > 0 THEN n2 * ln(n2 / d2) ELSE 0 END - (n1 + n2) * ln((n1 + n2) / (d1 + d2)), 9) AS gain
    FROM split WHERE d1 > 0 AND n2 / d2 < n1 / d1
)
SELECT DISTINCT ON (project_id, dataset_id, table_id) project_id, dataset_id, table_id, break_date, rate_before, rate_after
FROM rated WHERE gain > 10 ORDER BY project_id, dataset_id, table_id, gain DESC, break_date"""
