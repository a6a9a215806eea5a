"""Comparing Spark results with reference rows as multisets."""

import collections
import datetime
import decimal
import math


def norm(value):
    if hasattr(value, "asDict"):
        return norm(value.asDict(recursive=True))
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, datetime.date):
        return value.isoformat()
    return value


def spark_rows(df) -> collections.Counter:
    cols = df.columns
    return collections.Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], collections.Counter]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, collections.Counter(tuple(norm(v) for v in row) for row in rel.fetchall())


def assert_same_rows(df, con, sql: str) -> None:
    cols, expected = duck_rows(con, sql)
    assert df.columns == cols
    got = spark_rows(df)
    extra, missing = got - expected, expected - got
    assert not extra and not missing, (
        f"{sum(extra.values())} extra, e.g. {list(extra)[:2]}; "
        f"{sum(missing.values())} missing, e.g. {list(missing)[:2]}")


def rows_as_dicts(df) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]
