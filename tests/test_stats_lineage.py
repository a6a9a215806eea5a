"""Usage statistics, lineage, families and the idle forecast."""

import math
from collections import defaultdict, deque
from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from idlescope import schemas
from idlescope.operators.access import last_access_global
from idlescope.operators.families import shard_retention, unused_table_families
from idlescope.operators.forecast import forecast_backtest, idle_table_forecast
from idlescope.operators.lineage import (
    idle_refresh_cost,
    idle_through_lineage,
    lineage_closure,
    lineage_edges,
)
from idlescope.operators.stats import (
    approx_distinct_users_per_table,
    approx_idle_age_quantiles,
    approx_top_tables,
    table_access_counts,
)
from idlescope.plans.inputs import AuditInputs
from idlescope.plans.reports import total_logs_from_log

AS_OF = date(2024, 7, 1)
KEY = ("project_id", "dataset_id", "table_id")


def test_approx_distinct_users_within_five_percent(spark, sf001):
    log = AuditInputs(spark, sf001).job_log
    exact = {tuple(r[k] for k in KEY): r.users for r in table_access_counts(log).collect()}
    approx = {tuple(r[k] for k in KEY): r.users
              for r in approx_distinct_users_per_table(log).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_idle_age_quantiles_within_rank_tolerance(spark, sf001):
    inputs = AuditInputs(spark, sf001)
    last = last_access_global(total_logs_from_log(inputs.job_log))
    got = approx_idle_age_quantiles(inputs.table_catalog, last, AS_OF).collect()
    keys = inputs.table_catalog.select(*KEY).distinct()
    idle = (keys.join(last, list(KEY)).where(F.col("last_run_date").isNotNull())
            .select("project_id", F.datediff(F.lit(AS_OF), "last_run_date").alias("d")))
    per_project = defaultdict(list)
    for r in idle.collect():
        per_project[r.project_id].append(r.d)
    assert {r.project_id for r in got} == set(per_project)
    for r in got:
        values = sorted(per_project[r.project_id])
        n = len(values)
        assert r.tables == n
        slack = math.ceil(0.01 * n)
        for q, v in ((0.5, r.p50_idle_days), (0.9, r.p90_idle_days)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rank - target) for rank in ranks) <= slack


def test_top_tables_share(spark, sf001):
    log = AuditInputs(spark, sf001).job_log
    refs = log.select(F.inline("referenced_tables"))
    total = refs.count()
    counts = {tuple(r[k] for k in KEY): r["count"] for r in refs.groupBy(*KEY).count().collect()}
    got = {tuple(r[k] for k in KEY): r.share for r in approx_top_tables(log).collect()}
    assert {k for k, c in counts.items() if c / total >= 0.01} <= set(got)
    for k, share in got.items():
        assert counts[k] / total >= 0.009
        assert abs(share - counts[k] / total) <= 0.1 * counts[k] / total


def lineage_log(spark, edges, reads=()):
    """Made-up job rows: each (up, down) pair is a finished write job, and
    each (table, day) in ``reads`` a plain SELECT on that day."""
    def ref(name):
        return {"project_id": "p", "dataset_id": "d", "table_id": name}
    rows, job = [], 0
    for up, down in edges:
        job += 1
        rows.append((job, "p", "etl@example.com", "QUERY", "INSERT", "DONE", "US",
                     None, datetime(2024, 6, 1, tzinfo=timezone.utc), None, None, None, None,
                     None, None, f"INSERT INTO {down} SELECT * FROM {up}", [ref(up)], ref(down)))
    for table, day in reads:
        job += 1
        rows.append((job, "p", "analyst@example.com", "QUERY", "SELECT", "DONE", "US",
                     None, datetime.combine(day, datetime.min.time(), timezone.utc), None, None,
                     None, None, None, None, f"SELECT * FROM {table}", [ref(table)],
                     {"project_id": "p", "dataset_id": "_anon", "table_id": "r"}))
    return spark.createDataFrame(rows, schemas.JOB_LOG)


def brute_force_closure(edges):
    down_to_up = defaultdict(set)
    for up, down in edges:
        if up != down:
            down_to_up[down].add(up)
    closure = {}
    for start in {d for _, d in edges}:
        seen, queue = {start: 0}, deque([start])
        while queue:
            node = queue.popleft()
            for up in down_to_up[node]:
                if up not in seen:
                    seen[up] = seen[node] + 1
                    queue.append(up)
        for node, hops in seen.items():
            if node != start:
                closure[(start, node)] = hops
    return closure


def test_lineage_closure_matches_breadth_first_search(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "d"), ("a", "d"), ("x", "c"), ("b", "b"),
             ("a", "b"), ("e", "f")]
    got = {(r.table_id, r.up_table_id): r.hops
           for r in lineage_closure(lineage_log(spark, edges)).collect()}
    assert got == brute_force_closure(edges)


def test_lineage_closure_ends_on_cycles(spark):
    # a -> b -> c -> a loops; d feeds the loop.
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("d", "a")]
    got = {(r.table_id, r.up_table_id): r.hops
           for r in lineage_closure(lineage_log(spark, edges)).collect()}
    assert got == brute_force_closure(edges)
    assert got[("c", "d")] == 3 and ("a", "a") not in got


def test_idle_refresh_cost_counts_recent_writes_of_unread_tables(spark):
    # Made-up jobs: (job, statement, day, bytes, slot_ms, error, reads, writes).
    def ref(name):
        return {"project_id": "p", "dataset_id": "_anon" if name == "anon" else "d",
                "table_id": name}
    jobs = [
        (1, "INSERT", date(2024, 6, 1), 100, 10, None, ["src"], "daily"),
        (2, "INSERT", date(2024, 6, 2), 50, 5, None, ["src"], "daily"),
        (2, "INSERT", date(2024, 6, 2), 50, 5, None, ["src"], "daily"),
        (3, "MERGE", date(2024, 6, 3), 7, 1, None, ["daily", "src"], "daily"),
        (4, "INSERT", date(2024, 6, 1), 1, 1, None, ["src"], "used"),
        (5, "SELECT", date(2024, 6, 20), 1, 1, None, ["used"], "anon"),
        (6, "INSERT", date(2024, 6, 1), 9, 2, None, ["src"], "old_read"),
        (7, "SELECT", date(2024, 1, 10), 1, 1, None, ["old_read"], "anon"),
        (8, "INSERT", date(2024, 1, 5), 3, 3, None, ["src"], "stale_writer"),
        (9, "INSERT", date(2024, 6, 1), 3, 3, None, ["src"], "not_in_catalog"),
        (10, "INSERT", date(2024, 6, 1), 3, 3, "invalidQuery", ["src"], "failed"),
        (11, "INSERT", date(2024, 6, 1), 3, 3, None, ["src"], "ev_20240601"),
        (12, "SELECT", date(2024, 6, 20), 1, 1, None, ["ev_*"], "anon"),
    ]
    rows = [(job, "p", "etl@example.com", "QUERY", stmt, "DONE", "US", None,
             datetime.combine(day, datetime.min.time(), timezone.utc), None, None,
             nbytes, slot, err, None, f"{stmt} ...", [ref(r) for r in reads], ref(dest))
            for job, stmt, day, nbytes, slot, err, reads, dest in jobs]
    log = spark.createDataFrame(rows, schemas.JOB_LOG)
    names = ["src", "daily", "used", "old_read", "stale_writer", "failed", "ev_20240601"]
    catalog = spark.createDataFrame([("p", "d", n, 0, 0, 0, 5, 1) for n in names] * 2,
                                    schemas.TABLE_CATALOG)
    got = {r.table_id: (r.size_bytes, r.refresh_jobs, r.bytes_processed, r.slot_ms,
                        r.last_refresh_date, r.last_read_date)
           for r in idle_refresh_cost(log, catalog, AS_OF).collect()}
    assert got == {
        "daily": (5, 3, 157, 16, date(2024, 6, 3), None),
        "old_read": (5, 1, 9, 2, date(2024, 6, 1), date(2024, 1, 10)),
    }


def test_lineage_ignores_anonymous_failed_and_running_writes(spark, sf001):
    edges = lineage_edges(AuditInputs(spark, sf001).job_log)
    assert edges.where(F.col("down.dataset_id").startswith("_")).count() == 0
    assert edges.where(F.col("up") == F.col("down")).count() == 0


def test_idle_through_lineage_propagates_upstream(spark):
    # raw -> staged -> mart (read last week); raw -> scratch (never read);
    # old -> dead (read long ago).
    edges = [("raw", "staged"), ("staged", "mart"), ("raw", "scratch"), ("old", "dead")]
    reads = [("mart", date(2024, 6, 25)), ("dead", date(2023, 12, 1))]
    log = lineage_log(spark, edges, reads)
    names = ["raw", "staged", "mart", "scratch", "old", "dead"]
    catalog = spark.createDataFrame([("p", "d", n, 0, 0, 0, 0, 1) for n in names],
                                    schemas.TABLE_CATALOG)
    got = {r.table_id: (r.idle_through_lineage, r.downstream_tables, r.live_downstream_tables)
           for r in idle_through_lineage(log, catalog, AS_OF).collect()}
    assert got == {"raw": (False, 2, 1), "staged": (False, 1, 1), "old": (True, 1, 0)}


def test_reads_through_a_wildcard_count_for_its_shards(spark):
    log = lineage_log(spark, [("ev_*", "mart"), ("old_*", "dead")],
                      [("mart", date(2024, 6, 25)), ("daily_*", date(2024, 6, 20))])
    names = ["ev_20240101", "old_20240101", "mart", "dead", "daily_20240101"]
    catalog = spark.createDataFrame([("p", "d", n, 0, 0, 0, 0, 1) for n in names],
                                    schemas.TABLE_CATALOG)
    idle = {r.table_id: (r.idle_through_lineage, r.last_pipeline_read)
            for r in idle_through_lineage(log, catalog, AS_OF).collect()}
    assert idle == {"ev_20240101": (False, date(2024, 6, 1)), "old_20240101": (True, date(2024, 6, 1))}
    forecast = {r.table_id: r.last_run_date for r in idle_table_forecast(log, catalog, AS_OF).collect()}
    assert forecast["daily_20240101"] == date(2024, 6, 20)


def test_families_count_wildcards_for_every_matching_shard(spark):
    catalog = spark.createDataFrame(
        [("p", "d", "log_20240101", 0, 0, None, 10, 1),
         ("p", "d", "log_20240102", 0, 0, None, 20, 1),
         ("p", "d", "logbook", 0, 0, None, 5, 1),
         ("p", "e", "log_20240101", 0, 0, None, None, 1)], schemas.TABLE_CATALOG)
    logs = spark.createDataFrame(
        [("u", "QUERY", date(2024, 6, 1), "p", "d", "log_*", "q", 1),
         ("u", "QUERY", date(2024, 5, 1), "p", "d", "logbook", "q", 1)], schemas.TOTAL_LOGS)
    got = {(r.dataset_id, r.family): (r.tables, r.size_bytes, r.last_run_date, r.idle_days)
           for r in unused_table_families(catalog, logs, AS_OF).collect()}
    assert got == {("d", "log"): (2, 30, date(2024, 6, 1), 30),
                   ("d", "logbook"): (1, 5, date(2024, 5, 1), 61),
                   ("e", "log"): (1, None, None, None)}


def test_forecast_beats_naive_baseline_on_held_out_months(spark, sf001):
    inputs = AuditInputs(spark, sf001)
    rows = forecast_backtest(inputs.job_log, inputs.table_catalog, AS_OF).collect()
    assert rows
    accuracy = sum(r.will_be_idle == r.went_idle for r in rows) / len(rows)
    majority = max(sum(r.went_idle for r in rows), sum(not r.went_idle for r in rows)) / len(rows)
    assert accuracy >= majority
    current = idle_table_forecast(inputs.job_log, inputs.table_catalog, AS_OF)
    assert current.where((F.col("idle_days") > 90) | (F.col("p_idle") > 1)).count() == 0


def test_shard_retention_counts_shards_older_than_the_oldest_read(spark):
    # Made-up catalog, listed twice as a repeated export would.
    sizes = {"events_20240101": 1, "events_20240102": 2, "events_20240103": 4,
             "events_20240104": 8, "logs_20240101": 16, "logs_20240102": 32,
             "single_20240101": 64, "dim": 128}
    catalog = spark.createDataFrame(
        [("p", "d", name, 0, 0, 0, size, 1) for name, size in sizes.items()] * 2,
        schemas.TABLE_CATALOG)

    def job(job_id, table):
        ref = {"project_id": "p", "dataset_id": "d", "table_id": table}
        return (job_id, "p", "analyst@example.com", "QUERY", "SELECT", "DONE", "US", None,
                datetime(2024, 6, 1, tzinfo=timezone.utc), None, None, None, None, None,
                None, f"SELECT * FROM {table}", [ref], None)
    log = spark.createDataFrame([job(2, "events_20240104"), job(3, "events_20240103*"),
                                 job(3, "events_20240103*")], schemas.JOB_LOG)
    got = {r.family: (r.shards, r.size_bytes, r.oldest_shard, r.newest_shard, r.read_shards,
                      r.oldest_read_shard, r.unread_old_shards, r.unread_old_bytes,
                      r.wildcard_jobs)
           for r in shard_retention(catalog, log).collect()}
    assert got == {
        "events": (4, 15, "20240101", "20240104", 2, "20240103", 2, 3, 1),
        "logs": (2, 48, "20240101", "20240102", 0, None, 2, 48, 0),
        "single": (1, 64, "20240101", "20240101", 0, None, 1, 64, 0),
    }
