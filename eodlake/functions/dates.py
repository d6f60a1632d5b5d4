"""Date helpers: frames of requested dates and the seven-month history window."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def date_frame(spark: SparkSession, start, end, weekdays_only: bool = False,
               name: str = "trade_date") -> DataFrame:
    """One row per day from start to end inclusive; empty when start is after end or one of them is None."""
    if start is None or end is None:
        return spark.createDataFrame([], f"{name} date")
    start_d, end_d = as_date(start), as_date(end)
    if start_d > end_d:
        return spark.createDataFrame([], f"{name} date")
    days = (spark.range(1)
            .select(F.explode(F.sequence(F.lit(start_d), F.lit(end_d), F.expr("INTERVAL 1 DAY"))).alias(name)))
    if weekdays_only:
        days = days.where(F.dayofweek(name).between(2, 6))
    return days


def explicit_dates(spark: SparkSession, dates, name: str = "trade_date") -> DataFrame:
    rows = sorted({as_date(d) for d in dates})
    return spark.createDataFrame([(d,) for d in rows], f"{name} date")


def history_floor(day: Column) -> Column:
    """First day of the month six months before the day's month."""
    return F.trunc(F.add_months(day, -6), "month")


def date_col(value) -> Column:
    """A date literal from text or a date, or the column itself."""
    if isinstance(value, Column):
        return value.cast("date")
    return F.lit(as_date(value))
