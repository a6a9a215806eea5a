"""Follow-ups on the audit, each against a plain version over all rows."""

from collections import defaultdict
from datetime import date, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from idlescope.functions.mining import column_refs
from idlescope.functions.shapes import query_shape
from idlescope.plans import reviews
from idlescope.plans.inputs import AuditInputs
from idlescope.plans.reports import total_logs_from_log, unused_tables
from idlescope.sources.scans import scan_table_catalog

AS_OF = date(2024, 7, 1)
KEY = ("project_id", "dataset_id", "table_id")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def inputs(spark, data_root, request):
    return AuditInputs(spark, f"{data_root}/{request.param}")


def by_key(rows, *values):
    found = {tuple(r[c] for c in KEY): tuple(r[v] for v in values) for r in rows}
    assert len(found) == len(rows)
    return found


def day(instant):
    return instant and instant.astimezone(timezone.utc).date()


def flagged(log, inputs, as_of):
    rows = unused_tables(scan_table_catalog(inputs.table_catalog), total_logs_from_log(log), as_of).collect()
    return by_key(rows, "severity_groups", "monthly_cost")


def test_audit_changes(inputs):
    log = inputs.job_log.unionByName(inputs.job_log_delta)
    dates = date(2024, 6, 1), AS_OF
    before, after = (flagged(log.where(F.to_date("export_time") <= F.lit(d)), inputs, d) for d in dates)
    expected = {}
    for key in before.keys() | after.keys():
        old, new = before.get(key, (None,))[0], after.get(key, (None,))[0]
        if old != new:
            expected[key] = ("relabelled" if old and new else "added" if new else "removed", old, new,
                             (after.get(key) or before[key])[1])
    got = reviews.audit_changes(log, inputs.table_catalog, *dates).collect()
    assert by_key(got, "change", "label_before", "label_after", "monthly_cost") == expected
    assert reviews.audit_changes(log, inputs.table_catalog, AS_OF, AS_OF).isEmpty()


def test_idle_label_backtest(inputs):
    dates = [date(2024, 3, 1), date(2024, 6, 1)]
    sizes = by_key(inputs.table_catalog.select(*KEY, "size_bytes").distinct().collect(), "size_bytes")
    uses = (inputs.job_log.where("query IS NOT NULL AND location = 'US'")
            .select(F.to_date("start_time").alias("day"), F.inline("referenced_tables")).distinct().collect())
    expected = defaultdict(lambda: [0, 0, 0])
    for start in dates:
        later = {tuple(r[c] for c in KEY) for r in uses if r.day and start <= r.day < start + timedelta(30)}
        for key, (label, _) in flagged(inputs.job_log.where(F.to_date("start_time") < F.lit(start)), inputs, start).items():
            count = expected[start, label]
            count[0] += 1
            count[1] += key in later
            count[2] += (sizes[key][0] or 0) * (key in later)
    got = reviews.idle_label_backtest(inputs.job_log, inputs.table_catalog, dates).collect()
    assert {(r[0], r[1]): list(r[2:]) for r in got} == expected


def test_idle_storage_growth(inputs):
    idle = unused_tables(scan_table_catalog(inputs.table_catalog), total_logs_from_log(inputs.job_log), AS_OF)
    sizes = defaultdict(dict)
    for r in inputs.table_sizes.collect():
        sizes[tuple(r[c] for c in KEY)][r.snapshot_date] = r.size_bytes
    got = by_key(reviews.idle_storage_growth(idle, inputs.table_sizes, AS_OF).collect(),
                 "snapshots", "first_size_bytes", "last_size_bytes", "growth_bytes", "idle_cost")
    since = by_key(idle.collect(), "last_modified_date")
    assert got.keys() == since.keys()
    for key, (start,) in since.items():
        taken = [size for at, size in sorted(sizes[key].items()) if start <= at <= AS_OF]
        known = [size for size in taken if size is not None]
        figures = (known[0], known[-1], known[-1] - known[0]) if known else (None,) * 3
        assert got[key][:4] == (len(taken), *figures)
        assert got[key][4] == (pytest.approx(sum(s / 1e9 * 0.02 for s in known)) if known else None)


def test_schedule_kept_tables(inputs):
    schedule = {r.job_id: r.schedule_id for r in inputs.job_schedules.collect()}
    catalog = {tuple(r) for r in inputs.table_catalog.select(*KEY).collect()}
    scheduled, ad_hoc = defaultdict(set), defaultdict(set)
    for r in inputs.job_log.where("query IS NOT NULL AND start_time IS NOT NULL AND location = 'US'").collect():
        for ref in r.referenced_tables or []:
            name = ref.table_id or ""
            read = ([t for t in catalog if t[:2] == ref[:2] and t[2].startswith(name[:-1])] if name.endswith("*")
                    else {tuple(ref)} & catalog)
            for table in read:
                if r.destination_table is None or table != tuple(r.destination_table):
                    if r.job_id in schedule:
                        scheduled[table].add((schedule[r.job_id], r.job_id, day(r.start_time)))
                    else:
                        ad_hoc[table].add(day(r.start_time))
    expected, since = {}, AS_OF - timedelta(90)
    for table, reads in scheduled.items():
        recent = [r for r in reads if r[2] >= since]
        last = max(ad_hoc[table], default=None)
        if recent and (last is None or last < since):
            expected[table] = (len({r[0] for r in recent}), len({r[1] for r in recent}), max(r[2] for r in recent), last)
    got = reviews.schedule_kept_tables(inputs.job_log, inputs.job_schedules, inputs.table_catalog, AS_OF).collect()
    assert by_key(got, "schedules", "jobs", "last_scheduled_date", "last_ad_hoc_date") == expected


def newest_jobs(job_log):
    newest = {}
    for r in job_log.withColumn("names", column_refs(F.col("query"))).withColumn("shape", query_shape(F.col("query"))).collect():
        if r.job_id not in newest or r.export_time > newest[r.job_id].export_time:
            newest[r.job_id] = r
    return [r for r in newest.values() if r.query is not None]


def test_partition_filter_gaps(inputs):
    columns = defaultdict(set)
    for r in inputs.column_catalog.where("is_partitioning_column = 'YES'").collect():
        columns[r.table_catalog, r.table_schema, r.table_name].add(r.column_name.lower())
    expected = defaultdict(lambda: (0, 0, 0))
    for r in newest_jobs(inputs.job_log):
        if r.state == "DONE" and r.error_reason is None:
            for table in {tuple(t) for t in r.referenced_tables or []} & columns.keys():
                missed = not columns[table] & {n.lower() for n in r.names}
                jobs, unfiltered, size = expected[table]
                expected[table] = jobs + 1, unfiltered + missed, size + missed * (r.total_bytes_processed or 0)
    got = reviews.partition_filter_gaps(inputs.job_log, inputs.column_catalog).collect()
    assert by_key(got, "jobs", "unfiltered_jobs", "unfiltered_bytes") == expected


def test_repeated_queries(inputs):
    groups = defaultdict(list)
    for r in newest_jobs(inputs.job_log):
        groups[r.shape].append(r)
    expected = {
        shape: (len(jobs), len({r.user_email for r in jobs}), len({r.query for r in jobs}),
                sum(r.total_bytes_processed or 0 for r in jobs), max((day(r.start_time) for r in jobs if r.start_time), default=None))
        for shape, jobs in groups.items() if shape and len(jobs) > 1}
    got = reviews.repeated_queries(inputs.job_log).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == expected


# Texts made up for the test.
@pytest.mark.parametrize("text, shape", [
    ("SELECT A,b  FROM `P.d.Ev_20240101`\n WHERE x IN (1, 2.5,'a''b')", "select a,b from `P.d.Ev` where x in (??)"),
    ("a -- it's\n b /* 'x */ c # d", "a b c"),
    ("a/**/b - c / d", "a b - c / d"),
    (r"x = 'it\'s -- no' , " + r'"q\\" y2 2y', "x = ? y2 ?"),
    ("IN (1, 2 ,3,'d')", "in (?)"),
    ("x = 'open -- \\", "x = ?"),
    ("`Open_20240101 X", "`Open X"),
    ("Ä_1 é", "Ä_1 é"),
    (" -- all\n", ""),
    ("", ""),
    ("'" + "a\\'" * 50_000 + "' " + "1," * 50_000 + "1", "? ?"),
])
def test_query_shape(spark, text, shape):
    assert spark.createDataFrame([(text,)], "q string").select(query_shape(F.col("q"))).first()[0] == shape
