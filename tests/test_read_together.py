"""Tables read together, against every set that jobs can have in common."""

import random
import re
from collections import Counter

import pytest

from idlescope.operators.read_together import read_together
from idlescope.plans.inputs import AuditInputs
from idlescope.sources.jobs_table import latest_job_versions

TABLE = "struct<project_id: string, dataset_id: string, table_id: string>"
LOG = f"job_id long, export_time long, destination_table {TABLE}, referenced_tables array<{TABLE}>"


def plain_sets(jobs: list[set[str]], min_jobs: int) -> dict[tuple[str, ...], tuple[int, float]]:
    """Intersects sets until no new ones appear, then counts the jobs of each."""
    distinct = Counter(map(frozenset, jobs))
    closed: set[frozenset[str]] = set()
    for basket in distinct:
        closed |= {basket & other for other in closed} | {basket}

    def count(names: frozenset[str]) -> int:
        return sum(n for basket, n in distinct.items() if names <= basket)

    found = {tuple(sorted(names)): count(names) for names in closed if len(names) > 1}
    return {names: (n, n / min(count(frozenset([name])) for name in names)) for names, n in found.items() if n >= min_jobs}


def by_set(df) -> dict[tuple[str, ...], tuple[int, float]]:
    rows = df.collect()
    found = {tuple(r["tables"]): (r["jobs"], r["share"]) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_given_logs(spark, data_root, folder):
    log = AuditInputs(spark, f"{data_root}/{folder}").job_log
    jobs = []
    for row in latest_job_versions(log).select("referenced_tables", "destination_table").collect():
        read = [t for t in row["referenced_tables"] or [] if t is not None and t != row["destination_table"]]
        jobs.append({f"{t['project_id']}.{t['dataset_id']}.{re.sub(r'_[0-9]{1,10}.*|_[*]', '', t['table_id'])}" for t in read if None not in t})
    expected = plain_sets(jobs, 5)
    assert expected and by_set(read_together(log)) == expected


@pytest.mark.parametrize("seed", range(3))
def test_overlapping_sets(spark, seed):
    rng = random.Random(seed)
    jobs = [set(rng.sample("abcdefghi", rng.randint(0, 6))) | ({"hot"} if rng.random() < 0.4 else set()) for _ in range(80)]
    log = spark.createDataFrame([(i, 1, None, [("p", "d", name) for name in job]) for i, job in enumerate(jobs)], LOG)
    expected = plain_sets([{f"p.d.{name}" for name in job} for job in jobs], 3)
    assert len(expected) > 50 and by_set(read_together(log, min_jobs=3)) == expected


def test_many_tables_in_every_run_make_one_set(spark):
    tables = [("p", "d", f"t{chr(97 + i // 26)}{chr(97 + i % 26)}") for i in range(60)]
    log = spark.createDataFrame([(i, 1, ("p", "d", "out"), [*tables, ("p", "d", "out")]) for i in range(5)] + [(9, 1, None, None)], LOG)
    assert by_set(read_together(log)) == {tuple(".".join(t) for t in tables): (5, 1.0)}


def test_shards_own_output_and_older_exports(spark):
    a, b, out = ("p", "d", "a_20240101"), ("p", "d", "b"), ("p", "d", "out")
    rows = [(i, 2, out, [a, ("p", "d", "a_*"), b, out, None, b]) for i in range(2)] + [(0, 1, None, [out, b]), (1, 1, None, [out, b]), (2, 1, None, [b, out])]
    assert by_set(read_together(spark.createDataFrame(rows, LOG), min_jobs=2)) == {("p.d.a", "p.d.b"): (2, 1.0)}
    assert by_set(read_together(spark.createDataFrame([], LOG))) == {}
