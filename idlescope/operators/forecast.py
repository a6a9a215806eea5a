"""Which catalog tables will go idle within the next 90 days.

A table is idle once its last use is more than 90 days old. For a table in
use today (last use at most 90 days ago), the model estimates its daily use
rate from the log: distinct days with use divided by the days the table was
observed (from its creation, or the start of the log, to the audit date).
Treating use days as a Poisson process, the chance that the table sees no use
before it crosses the 90-day line is ``exp(-rate * days_until_idle)``; a
table is predicted to go idle when that chance is at least one half.

Everything is per-table aggregation, so it scales with the catalog, and the
model is checked by a backtest: predict from the log up to a past date, then
compare with what the log shows afterwards.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlescope import TABLE_KEY
from idlescope.functions.dates import age_days, as_date_literal, epoch_millis_date, utc_date
from idlescope.operators.families import expand_wildcards
from idlescope.operators.tables import distinct_tables
from idlescope.session import spread

IDLE_AFTER_DAYS = 90
HORIZON_DAYS = 90


def _use_days(job_log: DataFrame, table_catalog: DataFrame, until: date) -> DataFrame:
    # Distinct (table, day) pairs of use by any job with query text, up to the
    # day before ``until``. A wildcard uses every catalog table it matches, which
    # can give many more rows than were read: they are made distinct only after
    # all partitions share them, so that no task holds them all.
    named = (job_log.where(F.col("query").isNotNull())
             .select(utc_date(F.col("start_time")).alias("day"), F.inline("referenced_tables"))
             .where(F.col("day") < as_date_literal(until))
             .select(*TABLE_KEY, "day").distinct())
    matched = expand_wildcards(named, table_catalog.select(*TABLE_KEY).distinct())
    return spread(named.unionByName(matched), *TABLE_KEY).distinct()


def idle_table_forecast(job_log: DataFrame, table_catalog: DataFrame, as_of: date,
                        horizon_days: int = HORIZON_DAYS,
                        idle_after_days: int = IDLE_AFTER_DAYS) -> DataFrame:
    """One row per catalog table in use at ``as_of`` with its idle forecast."""
    uses = _use_days(job_log, table_catalog, as_of)
    log_start = job_log.where(F.col("query").isNotNull()).select(
        F.min(utc_date(F.col("start_time")))).scalar()
    history = uses.groupBy(*TABLE_KEY).agg(
        F.max("day").alias("last_run_date"), F.count(F.lit(1)).alias("active_days"))
    tables = distinct_tables(table_catalog).select(
        *TABLE_KEY, epoch_millis_date(F.col("creation_time")).alias("creation_date"))
    observed_from = F.greatest(F.col("creation_date"), log_start)
    observed_days = F.greatest(age_days(as_of, observed_from), F.lit(1))
    idle_days = age_days(as_of, F.col("last_run_date"))
    days_until_idle = F.lit(idle_after_days + 1) - idle_days
    rate = F.least(F.col("active_days") / observed_days, F.lit(1.0))
    p_idle = F.exp(-F.col("daily_use_rate") * F.col("days_until_idle"))
    return (
        tables.join(history, list(TABLE_KEY))
        .select(*TABLE_KEY, "last_run_date", idle_days.alias("idle_days"), "active_days",
                rate.alias("daily_use_rate"), days_until_idle.alias("days_until_idle"))
        .where((F.col("idle_days") <= idle_after_days)
               & (F.col("days_until_idle") <= horizon_days))
        .withColumn("p_idle", p_idle)
        .withColumn("will_be_idle", F.col("p_idle") >= 0.5)
    )


def forecast_backtest(job_log: DataFrame, table_catalog: DataFrame, as_of: date,
                      horizon_days: int = HORIZON_DAYS,
                      idle_after_days: int = IDLE_AFTER_DAYS) -> DataFrame:
    """Forecast at ``as_of - horizon_days`` from the log before it, next to
    what happened: ``went_idle`` is true when the table saw no use between
    the forecast date and the day it would have crossed the idle line."""
    start = as_of - timedelta(days=horizon_days)
    forecast = idle_table_forecast(job_log, table_catalog, start, horizon_days, idle_after_days)
    later = _use_days(job_log, table_catalog, as_of).where(F.col("day") >= as_date_literal(start))
    deadline = F.date_add(as_date_literal(start), F.col("days_until_idle"))
    used_in_time = (forecast.select(*TABLE_KEY, "days_until_idle").join(later, list(TABLE_KEY))
                    .where(F.col("day") < deadline)
                    .select(*TABLE_KEY).distinct().withColumn("used", F.lit(True)))
    return forecast.join(used_in_time, list(TABLE_KEY), "left").withColumn(
        "went_idle", F.col("used").isNull()).drop("used")
