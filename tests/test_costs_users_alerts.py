"""Storage costs, users per period and idle alerts, each against a plain version over all rows."""

import re
from collections import defaultdict
from datetime import date, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from idlescope.operators.user_sketches import UserSketches
from idlescope.plans import costs, jobs
from idlescope.plans.inputs import AuditInputs
from idlescope.session import new_work_dir

KEY = ("project_id", "dataset_id", "table_id")
AS_OF = date(2024, 7, 1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def inputs(spark, data_root, request):
    return AuditInputs(spark, f"{data_root}/{request.param}")


def test_storage_bill_changes(inputs):
    cost = defaultdict(dict)
    for r in inputs.table_sizes.collect():
        cost[r.snapshot_date][tuple(r[c] for c in KEY)] = (r.size_bytes or 0) / 1e9 * 0.02
    dates, expected = sorted(cost), {}
    for earlier, later in zip(dates, dates[1:]):
        for project in {key[0] for key in cost[earlier].keys() | cost[later].keys()}:
            before, after = ({k: c for k, c in cost[d].items() if k[0] == project} for d in (earlier, later))
            change = [after[k] - before[k] for k in before.keys() & after.keys()]
            expected[project, later] = (sum(before.values()), sum(after.values()), sum(after[k] for k in after.keys() - before.keys()),
                                        sum(before[k] for k in before.keys() - after.keys()),
                                        sum(c for c in change if c > 0), -sum(c for c in change if c < 0))
    got = {(r[0], r[1]): tuple(r[2:]) for r in costs.storage_bill_changes(inputs.table_sizes).collect()}
    assert got.keys() == expected.keys()
    for key, values in got.items():
        assert values == pytest.approx(expected[key]), key
        assert values[0] + values[2] - values[3] + values[4] - values[5] == pytest.approx(values[1])


def test_idle_column_cost(spark, inputs):
    size, columns = {tuple(r[c] for c in KEY): r.size_bytes for r in inputs.table_catalog.collect()}, defaultdict(set)
    for r in inputs.column_catalog.collect():
        columns[r.table_catalog, r.table_schema, r.table_name].add(r.column_name)
    parts = defaultdict(list)
    for table, names in columns.items():
        for name in names:
            parts[re.sub("_[0-9]{8}", "", ".".join(table)), name].append(size[table] / len(names) if size.get(table) is not None else None)
    unused = jobs.run_unused_columns(spark, inputs.base_dir)
    got = costs.idle_column_cost(unused, inputs.column_catalog, inputs.table_catalog).collect()
    assert len(got) == unused.count()
    for r in got:
        found = parts[r.table_name, r.column_name]
        known = [p for p in found if p is not None]
        assert r.tables == len(found)
        assert r.monthly_cost == (pytest.approx(sum(known) / 1e9 * 0.02) if known else None)


def test_users_in_any_period(spark, inputs):
    sketches = UserSketches(spark, f"{new_work_dir(spark, 'users')}/sketches")
    periods = [(date(2024, 1, 1), date(2024, 6, 30)), (date(2024, 3, 5), date(2024, 3, 5)), (date(2024, 2, 1), date(2024, 4, 10))]
    assert sketches.users_in(periods).count() == 0
    for part in (0, 1, 1):  # in parts, one of them twice
        sketches.add(inputs.job_log.where(f"job_id % 2 = {part}"))
    users = defaultdict(set)
    for r in inputs.job_log.where("start_time IS NOT NULL").select("user_email", "start_time", F.inline("referenced_tables")).collect():
        day = r.start_time.astimezone(timezone.utc).date()
        for first, last in periods:
            if first <= day <= last:
                users[first, last, *(r[c] for c in KEY)].add(r.user_email)
    got = {tuple(r[:5]): r.users for r in sketches.users_in(periods).collect()}
    assert got.keys() == users.keys()
    assert all(abs(n - len(users[key])) <= 0.05 * len(users[key]) for key, n in got.items())


def test_estimates_stay_close_for_many_users(spark):
    log = spark.range(300_000).selectExpr("CAST(id % 100000 AS STRING) AS user_email", "TIMESTAMP '2024-01-01' + make_interval(0, 0, 0, CAST(id % 3 AS INT)) AS start_time",
                                          "array(named_struct('project_id', 'p', 'dataset_id', 'd', 'table_id', 't')) AS referenced_tables")
    sketches = UserSketches(spark, f"{new_work_dir(spark, 'users')}/sketches")
    sketches.add(log)
    assert sketches.users_in([(date(2024, 1, 1), date(2024, 1, 3))]).first()["users"] == pytest.approx(100_000, rel=0.05)


def plain_alerts(job_log, as_of):
    uses, expected = defaultdict(set), set()
    for r in job_log.where("query IS NOT NULL AND start_time IS NOT NULL AND location = 'US'").select("start_time", F.inline("referenced_tables")).collect():
        uses[tuple(r[c] for c in KEY)].add(r.start_time.astimezone(timezone.utc).date())
    for table, days in uses.items():
        days = sorted(d for d in days if d <= as_of)
        for day, later in zip(days, [*days[1:], None]):
            idle = day + timedelta(91)
            if idle <= as_of and (later is None or later > idle):
                expected.add((*table, "idle", idle, day))
                if later:
                    expected.add((*table, "used again", later, day))
    return expected
