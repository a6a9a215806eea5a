"""A small warehouse built by hand, through all four reports."""

from datetime import date, datetime, timezone

import pytest

from idlescope import schemas
from idlescope.plans.reports import total_logs, unused_columns, unused_tables, used_columns
from tests.helpers import rows_as_dicts

AS_OF = date(2024, 7, 1)


def ms(day: date) -> int:
    return int(datetime(day.year, day.month, day.day, tzinfo=timezone.utc).timestamp() * 1000)


def ts(y, m, d, h):
    return datetime(y, m, d, h, tzinfo=timezone.utc)


def ref(table):
    dataset, name = table.split(".")
    return {"project_id": "p", "dataset_id": dataset, "table_id": name}


@pytest.fixture(scope="module")
def warehouse(spark):
    tables = spark.createDataFrame([
        ("p", "a", "sales", 1, ms(date(2023, 1, 1)), 1_000_000_000_000),
        ("p", "b", "sales", 1, ms(date(2023, 1, 1)), 1_000_000_000),
        ("p", "a", "log_20230101", 1, ms(date(2023, 1, 1)), 25_000_000_000),
        ("p", "a", "log_20230102", 1, ms(date(2023, 1, 2)), 24_000_000_000),
        ("p", "a", "cold", 2, ms(date(2023, 1, 1)), 0),
        ("p", "a", "tmp", 1, ms(date(2024, 5, 1)), 125_000_000_000),
        ("p", "a", "tmp", 1, ms(date(2024, 5, 1)), 125_000_000_000),
    ], schemas.TABLES)
    columns = spark.createDataFrame(
        [("p", "a", "sales", c) for c in ("id", "amount", "note")]
        + [("p", "b", "sales", "id")]
        + [("p", "a", t, c) for t in ("log_20230101", "log_20230102") for c in ("id", "note")]
        + [("p", "a", "cold", "id"), ("p", "a", "tmp", "id"), ("p", "a", "tmp", "id")],
        schemas.COLUMNS)
    jobs = spark.createDataFrame([
        (1, "p", "u1@example.com", "QUERY", ts(2024, 3, 1, 10), "SELECT note FROM p.a.sales",
         [ref("a.sales")]),
        (2, "p", "u2@example.com", "QUERY", ts(2024, 3, 1, 11), "SELECT id FROM p.a.sales",
         [ref("a.sales")]),
        (3, "q", "u3@example.com", "QUERY", ts(2024, 2, 1, 9), "SELECT amount FROM p.a.sales",
         [ref("a.sales")]),
        (4, "p", "u1@example.com", "QUERY", ts(2024, 6, 30, 9), "SELECT id FROM p.b.sales",
         [ref("b.sales")]),
        (5, "p", "u1@example.com", "QUERY", ts(2024, 6, 30, 9), "SELECT id FROM `p.a.log_*`",
         [ref("a.log_*")]),
        (6, "p", "u1@example.com", "LOAD", ts(2024, 6, 30, 9), None, [ref("a.cold")]),
        (7, "p", "u1@example.com", "QUERY", ts(2024, 6, 30, 9), "SELECT 1", []),
        (8, "p", "u4@example.com", "QUERY", ts(2024, 5, 1, 9), "SELECT * FROM p.a.tmp",
         [ref("a.tmp")]),
        (9, "p", "u5@example.com", "QUERY", None, "SELECT id FROM p.a.tmp", None),
    ], schemas.JOBS)
    logs = total_logs(jobs).cache()
    used = used_columns(logs).cache()
    return tables, columns, logs, used


def test_total_logs_keeps_newest_job_per_project(warehouse):
    _, _, logs, _ = warehouse
    got = sorted((r["table_id"], r["user_email"], r["last_run_date"]) for r in rows_as_dicts(logs))
    assert got == [("log_*", "u1@example.com", date(2024, 6, 30)),
                   ("sales", "u1@example.com", date(2024, 6, 30)),
                   ("sales", "u2@example.com", date(2024, 3, 1)),
                   ("sales", "u3@example.com", date(2024, 2, 1)),
                   ("tmp", "u4@example.com", date(2024, 5, 1))]
    assert {r["last_call"] for r in rows_as_dicts(logs)} == {1}


def test_unused_tables(warehouse):
    tables, _, logs, _ = warehouse
    rows = rows_as_dicts(unused_tables(tables, logs, AS_OF, discount=0.05))
    got = sorted((r["full_table"], r["last_modified_date"], r["severity_groups"], r["size_gb"],
                  r["monthly_cost"], r["annual_cost"], r["last_called_by"], r["type"])
                 for r in rows)
    assert got == [
        ("p.a.cold", date(1980, 1, 11), "6 months unused", 0, 0, 0, None, "view"),
        ("p.a.log_20230101", date(1980, 1, 11), "6 months unused", 25, 1, 0, None, "table"),
        ("p.a.log_20230102", date(1980, 1, 11), "6 months unused", 24, 0, 0, None, "table"),
        ("p.a.sales", date(2024, 3, 1), "3 months unused", 1000, 20, 228, "u2@example.com",
         "table"),
        ("p.a.tmp", date(2024, 5, 1), "never used", 125, 3, 24, "u4@example.com", "table"),
    ]


def test_used_columns(warehouse):
    _, _, _, used = warehouse
    got = sorted((r["dataset_id"], r["table_id"], r["column_name"], r["last_run_date"])
                 for r in rows_as_dicts(used))
    assert got == [("a", "log", "id", date(2024, 6, 30)),
                   ("a", "sales", "amount", date(2024, 2, 1)),
                   ("a", "sales", "id", date(2024, 3, 1)),
                   ("b", "sales", "id", date(2024, 6, 30))]


def test_unused_columns(warehouse):
    _, columns, _, used = warehouse
    got = sorted((r["table_name"], r["column_name"], r["last_run_date"], r["severity_group"])
                 for r in rows_as_dicts(unused_columns(columns, used, AS_OF)))
    assert got == [("p.a.cold", "id", None, "more than 6"),
                   ("p.a.log", "note", None, "more than 6"),
                   ("p.a.sales", "amount", date(2024, 2, 1), "bet.3 and 6 m"),
                   ("p.a.sales", "id", date(2024, 3, 1), "bet.3 and 6 m"),
                   ("p.a.sales", "note", None, "more than 6"),
                   ("p.a.tmp", "id", None, "more than 6"),
                   ("p.b.sales", "id", date(2024, 3, 1), "bet.3 and 6 m")]
