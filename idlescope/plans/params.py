"""Run parameters shared by the reports."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlescope.functions.dates import utc_date

CHECKS = ("unused_tables", "unused_columns")


def audit_date(job_log: DataFrame) -> date:
    """The default audit date: the UTC day after the newest job start in the log.

    For a live log this is today; for an archived export it keeps a rerun's
    reports identical to the first run's. An empty log falls back to today.
    """
    newest = job_log.select(F.max(utc_date(F.col("start_time")))).first()[0]
    if newest is None:
        return datetime.now(timezone.utc).date()
    return newest + timedelta(days=1)


def validate_checks(checks: Iterable[str] | str) -> tuple[str, ...]:
    """The selected checks; an unknown name is an error."""
    if isinstance(checks, str):
        checks = [checks]
    chosen = tuple(dict.fromkeys(checks))
    unknown = [c for c in chosen if c not in CHECKS]
    if unknown:
        raise ValueError(f"unknown checks {unknown}; valid checks are {list(CHECKS)}")
    return chosen
