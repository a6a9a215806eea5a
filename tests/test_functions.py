from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from idlescope.functions import (
    annual_cost,
    column_severity,
    epoch_millis_date,
    last_run_or_sentinel,
    log_table_family,
    monthly_cost,
    qualified_name,
    size_gb,
    strip_date_suffix,
    table_severity,
    table_type_label,
    utc_date,
    validate_discount,
)

AS_OF = date(2024, 7, 1)


def one_column(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


@pytest.mark.parametrize("name,log_family,catalog_family", [
    ("plain", "plain", "plain"),
    ("events_20240101", "events", "events"),
    ("events_*", "events", "events_*"),
    ("events_2024*", "events", "events_2024*"),
    ("events*", "events*", "events*"),
    ("sales_2023", "sales", "sales_2023"),
    ("events_20240101_v2", "events", "events_v2"),
    ("t_2024010112", "t", "t12"),
    ("a_20240101_20240102", "a", "a"),
    ("user_2fa_codes", "user", "user_2fa_codes"),
    ("Größe_20240101", "Größe", "Größe"),
])
def test_table_families(spark, name, log_family, catalog_family):
    df = spark.createDataFrame([(name,)], "t string")
    row = df.select(log_table_family(F.col("t")), strip_date_suffix(F.col("t"))).first()
    assert (row[0], row[1]) == (log_family, catalog_family)


def test_qualified_name_never_skips_a_null_part(spark):
    got = one_column(spark, [("p", "d", "t"), ("p", None, "t")], "a string, b string, c string",
                     qualified_name(F.col("a"), F.col("b"), F.col("c")))
    assert got == ["p.d.t", None]


@pytest.mark.parametrize("tz", ["UTC", "America/Los_Angeles", "Asia/Tokyo"])
def test_utc_date_ignores_session_time_zone(spark, tz):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        rows = [(datetime(2024, 3, 10, 23, 30, tzinfo=timezone.utc),),
                (datetime(2024, 3, 11, 0, 0, tzinfo=timezone.utc),),
                (datetime(1969, 12, 31, 23, 59, tzinfo=timezone.utc),),
                (None,)]
        got = one_column(spark, rows, "ts timestamp", utc_date(F.col("ts")))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [date(2024, 3, 10), date(2024, 3, 11), date(1969, 12, 31), None]


def test_epoch_millis_date_rounds_toward_earlier_days(spark):
    rows = [(0,), (86_399_999,), (86_400_000,), (-1,), (-86_400_000,), (-86_400_001,), (None,)]
    got = one_column(spark, rows, "ms bigint", epoch_millis_date(F.col("ms")))
    assert got == [date(1970, 1, 1), date(1970, 1, 1), date(1970, 1, 2), date(1969, 12, 31),
                   date(1969, 12, 31), date(1969, 12, 30), None]


@pytest.mark.parametrize("size,gb,monthly,annual0,annual5", [
    (0, 0, 0, 0, 0),
    (499_999_999, 0, 0, 0, 0),
    (500_000_000, 1, 0, 0, 0),
    (24_000_000_000, 24, 0, 0, 0),
    (25_000_000_000, 25, 1, 12, 0),
    (125_000_000_000, 125, 3, 36, 24),
    (1_000_000_000_000, 1000, 20, 240, 228),
    (None, None, None, None, None),
])
def test_size_and_costs(spark, size, gb, monthly, annual0, annual5):
    df = spark.createDataFrame([(size,)], "b bigint")
    row = df.select(size_gb(F.col("b")), monthly_cost(F.col("b")),
                    annual_cost(F.col("b"), 0.0), annual_cost(F.col("b"), 0.05)).first()
    assert tuple(row) == (gb, monthly, annual0, annual5)


@pytest.mark.parametrize("bad", [-0.01, 1.01, "x", None, float("nan"), True])
def test_discount_outside_unit_interval_is_an_error(bad):
    with pytest.raises(ValueError):
        validate_discount(bad)


def test_discount_accepts_bounds_and_text():
    assert validate_discount(0) == 0.0
    assert validate_discount(1) == 1.0
    assert validate_discount("0.05") == 0.05


def test_type_labels(spark):
    got = one_column(spark, [(1,), (2,), (3,), (4,), (None,)], "t bigint",
                     table_type_label(F.col("t")))
    assert got == ["table", "view", "External", None, None]


@pytest.mark.parametrize("created,last_run,label", [
    (date(2024, 6, 1), date(2024, 6, 1), None),
    (date(2024, 5, 31), date(2024, 5, 31), "never used"),
    (date(2024, 3, 23), date(2024, 3, 23), "never used"),
    (date(2023, 5, 28), date(2023, 5, 28), "never used"),
    (date(2024, 1, 4), None, None),
    (date(2024, 1, 3), None, "6 months unused"),
    (date(2023, 5, 28), date(2024, 4, 2), None),
    (date(2023, 5, 28), date(2024, 4, 1), "3 months unused"),
    (date(2023, 5, 28), date(2024, 1, 3), "3 months unused"),
    (date(2023, 5, 28), date(2024, 1, 2), None),
])
def test_table_severity_boundaries(spark, created, last_run, label):
    got = one_column(spark, [(created, last_run)], "c date, l date",
                     table_severity(F.col("c"), F.col("l"), AS_OF))
    assert got == [label]


@pytest.mark.parametrize("matched,last_run,label", [
    (False, None, "more than 6"),
    (True, date(2024, 4, 2), "used in last 3 m"),
    (True, date(2024, 4, 1), "bet.3 and 6 m"),
    (True, date(2020, 1, 1), "bet.3 and 6 m"),
    (True, None, "used in last 3 m"),
])
def test_column_severity_boundaries(spark, matched, last_run, label):
    got = one_column(spark, [(matched, last_run)], "m boolean, l date",
                     column_severity(F.col("m"), F.col("l"), AS_OF))
    assert got == [label]


def test_sentinel_for_missing_run(spark):
    got = one_column(spark, [(None,), (date(2024, 1, 1),)], "d date",
                     last_run_or_sentinel(F.col("d")))
    assert got == [date(1980, 1, 11), date(2024, 1, 1)]
