"""Column owners and copied tables, each against a plain version over all rows."""

import re
from collections import Counter, defaultdict
from datetime import timezone

import pytest
from pyspark.sql import functions as F

from idlescope.functions.mining import RESERVED_WORDS, column_refs
from idlescope.operators.column_owners import column_owners, mentioned_columns
from idlescope.operators.copied_tables import copied_tables
from idlescope.plans.inputs import AuditInputs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def inputs(spark, data_root, request):
    return AuditInputs(spark, f"{data_root}/{request.param}")


def plain_mentions(query):
    """Names with the table that their alias stands for, by Python's regular expressions."""
    text = re.sub(r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|--[^\n]*|#[^\n]*|/\*[\s\S]*?\*/""", " ", query, flags=re.S)
    aliases = [(alias.lower(), table) for table, alias in re.findall(r"`([^`]+\.[^`]+\.[^`]+)`\s+(?:as\s+)?([^\W\d]\w*)", text, re.I)
               if alias.lower() not in RESERVED_WORDS]
    for pattern in (r"\bextract\s*\(\s*\w+\s+from\b|\bdistinct\s+from\b", r"\b(?:from|join)\s+[`\w.*-]+", r"\bas\s+[`\w]+", r"\b\w[\w.]*\s*\("):
        text = re.sub(pattern, " , ", text, flags=re.I)
    found = set()
    for match in re.finditer(r"\b[^\W\d]\w*", text):
        name, before = match[0].lower(), re.search(r"([^\W\d]\w*)\.$", text[max(0, match.start() - 200):match.start()])
        tables = [table for alias, table in aliases if before and alias == before[1].lower()]
        if name not in RESERVED_WORDS:
            found |= {(name, table) for table in tables or [None]}
    return found


def test_column_owners(inputs):
    columns = defaultdict(set)
    for r in inputs.column_catalog.collect():
        columns[r.table_catalog, r.table_schema, r.table_name].add(r.column_name)
    newest = {}
    for r in inputs.job_log.collect():
        if r.job_id not in newest or r.export_time > newest[r.job_id].export_time:
            newest[r.job_id] = r

    def matches(table, name):
        return table == name or name.endswith("*") and table.startswith(name[:-1])

    jobs, days = defaultdict(set), defaultdict(set)
    for r in newest.values():
        if r.query is None:
            continue
        mentions = plain_mentions(r.query)
        read = {t for ref in r.referenced_tables or [] for t in columns if t[:2] == ref[:2] and matches(t[2], ref.table_id or "")}
        for table in read:
            named = {name for name, only_in in mentions if only_in is None or matches(".".join(table), only_in)}
            for column in columns[table]:
                if column.lower() in named:
                    jobs[*table, column].add(r.job_id)
                    if r.start_time:
                        days[*table, column].add(r.start_time.astimezone(timezone.utc).date())
    got = {tuple(r[:4]): (r.jobs, r.last_run_date) for r in column_owners(inputs.job_log, inputs.column_catalog).collect()}
    assert got == {key: (len(ids), max(days[key], default=None)) for key, ids in jobs.items()}


# Texts made up for the test.
@pytest.mark.parametrize("text, expected", [
    ("SELECT a.x, B.Y, z FROM `p.d.t` AS a JOIN `p.d.u_*` b ON a.id = b.id",
     {("x", "p.d.t"), ("y", "p.d.u_*"), ("z", None), ("id", "p.d.t"), ("id", "p.d.u_*"), ("a", None), ("b", None)}),
    ("SELECT t.x FROM `p.d.t` WHERE y", {("x", None), ("t", None), ("y", None)}),
    ("SELECT q.x.deep FROM `p.d.t` -- `p.d.u` q\n q", {("x", "p.d.t"), ("deep", None), ("q", None)}),
    ("SELECT `order` x", {("x", None)}),
    ("", set()),
])
def test_mentioned_columns(spark, text, expected):
    row = spark.createDataFrame([(text,)], "q string").select(mentioned_columns(F.col("q")).alias("m"), column_refs(F.col("q")).alias("names")).first()
    assert {tuple(m) for m in row["m"]} == expected
    assert {m["name"] for m in row["m"]} == {name.lower() for name in row["names"]}


def test_copied_tables(inputs):
    columns, created = defaultdict(set), {}
    for r in inputs.column_catalog.collect():
        columns[r.table_catalog, r.table_schema, re.sub("_[0-9]{8}", "", r.table_name)].add(r.column_name.lower())
    for r in inputs.table_catalog.collect():
        key = r.project_id, r.dataset_id, re.sub("_[0-9]{8}", "", r.table_id)
        created[key] = min(created.get(key, r.creation_time), r.creation_time)
    groups = Counter(frozenset(c) for c in columns.values())
    similar = {a: [b for b in groups if len(a & b) / len(a | b) >= 0.8] for a in groups}
    members = defaultdict(list)
    for key, names in columns.items():
        members[frozenset(names)].append((created.get(key, float("inf")), ".".join(key)))
    expected = {}
    for key, names in columns.items():
        alike = similar[frozenset(names)]
        copies = sum(groups[b] for b in alike) - 1
        if copies:
            expected[key] = copies, groups[frozenset(names)] - 1, min(m for b in alike for m in members[b])[1]
    assert {tuple(r[:3]): tuple(r[3:]) for r in copied_tables(inputs.table_catalog, inputs.column_catalog).collect()} == expected
