"""Forward price adjustment: stored factors per date and adjusted bars.

Adjustment runs forward: prices on and after an event are multiplied by its
ratio; earlier prices never change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eodlake.operators.actions import factor_intervals, factor_on

DEFAULT_FACTOR_VERSION = "v1_corporate_action"


def build_price_adjustment_factor(bars: DataFrame, events: DataFrame, dates: DataFrame,
                                  factor_version: str = DEFAULT_FACTOR_VERSION) -> DataFrame:
    """Factor and event count of each instrument with a stored bar on each target date.

    The as-of join runs once over all (date, instrument) pairs of the range; the
    factor is stored rounded half-up to 10 decimals.
    """
    keys = (bars.select("trade_date", "instrument_id")
            .join(dates.select("trade_date"), "trade_date", "left_semi").distinct())
    with_factor = factor_on(keys, factor_intervals(events))
    return with_factor.select(
        "trade_date", "instrument_id", F.lit(factor_version).alias("factor_version"),
        F.col("factor").cast("decimal(20,10)").alias("cumulative_factor"),
        F.col("event_count").cast("int").alias("derived_from_event_count"))


def build_daily_price_adjusted(bars: DataFrame, factors: DataFrame, dates: DataFrame, run_ts,
                               adjustment_version: str = DEFAULT_FACTOR_VERSION) -> DataFrame:
    """Stored bars times their date's stored factor, for dates that have factors of the version.

    Every bar of such a date is kept (repeats included); an instrument without a
    factor uses 1.0. Volume is not carried.
    """
    version = factors.where(F.col("factor_version") == adjustment_version)
    factor_dates = (version.select("trade_date").distinct()
                    .join(dates.select("trade_date"), "trade_date", "left_semi"))
    day_bars = bars.join(factor_dates, "trade_date", "left_semi")
    per_bar = day_bars.join(version.select("trade_date", "instrument_id",
                                           F.col("cumulative_factor").cast("double").alias("_f")),
                            ["trade_date", "instrument_id"], "left")
    factor = F.coalesce(F.col("_f"), F.lit(1.0))
    return per_bar.select(
        "trade_date", "instrument_id",
        F.when(F.col("market_code") == F.lit("ETF"), F.lit("ETF")).otherwise(F.lit("COMMON")).alias("asset_type"),
        (F.col("open") * factor).alias("adj_open"), (F.col("high") * factor).alias("adj_high"),
        (F.col("low") * factor).alias("adj_low"), (F.col("close") * factor).alias("adj_close"),
        factor.alias("adjustment_factor"), F.lit(adjustment_version).alias("adjustment_version"),
        F.lit("RAW").alias("source_price_type"), F.lit(run_ts).cast("timestamp").alias("built_at"))
