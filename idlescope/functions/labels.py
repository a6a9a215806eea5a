"""Labels: table type names and the severity rules of the two idle reports."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from idlescope.functions.dates import age_days

# Type codes of the table catalog and their report labels.
TYPE_LABELS = {1: "table", 2: "view", 3: "External"}

# Table severity labels, in rule order.
NEVER_USED = "never used"
SIX_MONTHS_UNUSED = "6 months unused"
THREE_MONTHS_UNUSED = "3 months unused"

# Column severity labels.
COLUMN_NEVER_MATCHED = "more than 6"
COLUMN_STALE = "bet.3 and 6 m"
COLUMN_RECENT = "used in last 3 m"

# Written as the last run date of tables the log never mentions.
NO_RUN_SENTINEL = date(1980, 1, 11)

# Day thresholds of the rules.
NEVER_USED_MIN_AGE = 30
RECENT_DAYS = 90
RETENTION_DAYS = 180


def table_type_label(type_code: Column) -> Column:
    label = None
    for code, name in TYPE_LABELS.items():
        label = (F.when(type_code == code, name) if label is None
                 else label.when(type_code == code, name))
    return label


def table_severity(creation_date: Column, last_run_date: Column, as_of: date) -> Column:
    """First matching rule wins; no rule gives null.

    1. used only on its creation day, at least 31 days ago: never used
    2. never used in the log and created at least 180 days ago: 6 months unused
    3. last used 91 to 180 days ago: 3 months unused
    A table last used more than 180 days ago only matches rule 1: the log is
    assumed to hold about six months, so older uses are not expected.
    """
    run_age = age_days(as_of, last_run_date)
    created_age = age_days(as_of, creation_date)
    return (
        F.when((last_run_date == creation_date) & (run_age > NEVER_USED_MIN_AGE), NEVER_USED)
        .when(last_run_date.isNull() & (created_age >= RETENTION_DAYS), SIX_MONTHS_UNUSED)
        .when((run_age > RECENT_DAYS) & (run_age <= RETENTION_DAYS), THREE_MONTHS_UNUSED)
    )


def column_severity(matched: Column, last_run_date: Column, as_of: date) -> Column:
    """'more than 6' without any usage match, 'bet.3 and 6 m' when the match is
    older than 90 days (no upper bound), else 'used in last 3 m' (a null date
    included)."""
    return (
        F.when(~F.coalesce(matched, F.lit(False)), COLUMN_NEVER_MATCHED)
        .when(age_days(as_of, last_run_date) > RECENT_DAYS, COLUMN_STALE)
        .otherwise(COLUMN_RECENT)
    )


def last_run_or_sentinel(last_run_date: Column) -> Column:
    return F.coalesce(last_run_date, F.lit(NO_RUN_SENTINEL))
