"""Calendar dates that do not depend on the session time zone.

Job start times are instants; the audit reasons in UTC calendar days. Going
through epoch arithmetic keeps the result identical whatever
``spark.sql.session.timeZone`` a cluster runs with.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MILLIS_PER_DAY = 86_400_000


def _floor_days(value: Column, unit_per_day: int) -> Column:
    # (v - pmod(v, d)) is an exact multiple of d, so the division is exact and
    # rounds toward earlier days for instants before 1970.
    per_day = F.lit(unit_per_day)
    return ((value - F.pmod(value, per_day)) / per_day).cast("int")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp; null stays null."""
    return F.date_from_unix_date(_floor_days(F.unix_micros(ts), MICROS_PER_DAY))


def epoch_millis_date(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds; null stays null."""
    return F.date_from_unix_date(_floor_days(ms, MILLIS_PER_DAY))


def as_date_literal(as_of: date) -> Column:
    if not isinstance(as_of, date):
        raise TypeError(f"as_of must be a datetime.date, got {type(as_of).__name__}")
    return F.lit(as_of)


def days_before(as_of: date, days: int) -> Column:
    """``as_of`` minus a whole number of days, as a date literal."""
    return F.date_sub(as_date_literal(as_of), days)


def age_days(as_of: date, day: Column) -> Column:
    """Whole days from ``day`` to ``as_of``."""
    return F.datediff(as_date_literal(as_of), day)


def age_cutoffs(as_of: date, days=(30, 90, 180)) -> dict[int, Column]:
    """``as_of`` minus each number of days: the dates the idle rules compare to."""
    return {n: days_before(as_of, n) for n in days}
