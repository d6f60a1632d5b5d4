"""Session calendar: open dates, the calendar merge and a weekday calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eodlake.functions.dates import date_col, date_frame
from eodlake.operators.merge import keyed_merge, last_per_key

CALENDAR_COLUMNS = ["trade_date", "is_open", "market_scope", "open_time", "close_time", "is_half_day",
                    "prev_trade_date", "next_trade_date"]


def open_sessions_in_range(market_days: DataFrame, start=None, end=None) -> DataFrame:
    """Open dates of the stored calendar within an inclusive range, ascending."""
    days = market_days.where(F.col("is_open"))
    if start is not None:
        days = days.where(F.col("trade_date") >= date_col(start))
    if end is not None:
        days = days.where(F.col("trade_date") <= date_col(end))
    return days.select("trade_date").orderBy("trade_date")


def weekday_calendar(spark: SparkSession, start, end) -> DataFrame:
    """One row per day; Monday to Friday open 09:00-15:30, scope KRX, no holidays.

    ``prev_trade_date`` is the previous open day in the range; ``next_trade_date``
    the next one, NULL on closed days. The calendar is one ordered series of one
    row a day, so its window has no partition key.
    """
    days = date_frame(spark, start, end).withColumn("is_open", F.dayofweek("trade_date").between(2, 6))
    w = Window.partitionBy(F.lit(1)).orderBy("trade_date")
    open_day = F.when(F.col("is_open"), F.col("trade_date"))
    return days.select(
        "trade_date", "is_open", F.lit("KRX").alias("market_scope"),
        F.when(F.col("is_open"), F.lit("09:00:00")).alias("open_time"),
        F.when(F.col("is_open"), F.lit("15:30:00")).alias("close_time"),
        F.lit(False).alias("is_half_day"),
        F.last(open_day, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("prev_trade_date"),
        F.when(F.col("is_open"), F.first(open_day, ignorenulls=True)
               .over(w.rowsBetween(1, Window.unboundedFollowing))).alias("next_trade_date"))


def calendar_incoming(calendar_rows: DataFrame, start, end, requested_by) -> DataFrame:
    """Last valid feed record per day of start..end from responses requested on or before ``requested_by``."""
    rows = calendar_rows.where(
        (F.col("error_count") == 0)
        & (F.col("requested_date") <= date_col(requested_by))
        & F.col("trade_date").between(date_col(start), date_col(end)))
    return last_per_key(rows.select(*CALENDAR_COLUMNS, "response_id", "position"), ["trade_date"],
                        ["response_id", "position"]).select(*CALENDAR_COLUMNS)


def sync_market_calendar(market_days: DataFrame, calendar_rows: DataFrame, start, end, run_ts,
                         lookback_days: int = 10) -> DataFrame:
    """Upsert the calendar for the target dates and the ten days before the first.

    A matched date takes every incoming column, NULLs included, and keeps
    ``created_at``; new dates are stamped with the run time.
    """
    window_start = F.date_sub(date_col(start), lookback_days)
    incoming = calendar_incoming(calendar_rows, window_start, end, end)
    stored = market_days.select(*CALENDAR_COLUMNS, "created_at")
    return keyed_merge(stored, incoming, ["trade_date"], CALENDAR_COLUMNS[1:],
                       insert_defaults={"created_at": F.lit(run_ts).cast("timestamp")})
