"""Investable-universe screening per date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_UNIVERSE = "core_equity_etf"
DEFAULT_MIN_PRICE = 1000.0
DEFAULT_MIN_TURNOVER = 100_000_000.0


def build_universe_snapshot(bars: DataFrame, adjusted: DataFrame, instruments: DataFrame, dates: DataFrame,
                            universe_name: str = DEFAULT_UNIVERSE, min_price: float = DEFAULT_MIN_PRICE,
                            min_turnover: float = DEFAULT_MIN_TURNOVER, include_etf: bool = True) -> DataFrame:
    """Screen each date's instruments into the universe: one row each, with one exclusion reason.

    The last-delivered bar of the date decides; repeats and earlier versions add no rows. Its close times the
    instrument's stored adjustment factor of the date is the price that counts.

    Later reasons override earlier ones: not_tradable, listing_status_not_active,
    below_min_turnover (NULL as 0), below_min_price (NULL as 0), etf_excluded.
    """
    d = dates.select("trade_date")
    last = (bars.join(d, "trade_date", "left_semi").groupBy("trade_date", "instrument_id")
            .agg(F.max_by(F.struct("close", "turnover"), F.struct("response_id", "seq")).alias("_bar")))
    adj = (adjusted.join(d, "trade_date", "left_semi").groupBy("trade_date", "instrument_id")
           .agg(F.max("asset_type").alias("asset_type"), F.max("adjustment_factor").alias("_factor")))
    inst = instruments.select("instrument_id", "symbol", "name_kr", "market_code", "listing_status", "is_tradable")
    rows = last.join(adj, ["trade_date", "instrument_id"]).join(inst, "instrument_id")
    price = F.coalesce(F.col("_bar.close") * F.col("_factor"), F.lit(0.0))
    reason = (F.when(F.lit(not include_etf) & (F.col("asset_type") == F.lit("ETF")), F.lit("etf_excluded"))
              .when(price < F.lit(min_price), F.lit("below_min_price"))
              .when(F.coalesce(F.col("_bar.turnover"), F.lit(0.0)) < F.lit(min_turnover), F.lit("below_min_turnover"))
              .when(F.col("listing_status") != F.lit("ACTIVE"), F.lit("listing_status_not_active"))
              .when(~F.col("is_tradable"), F.lit("not_tradable")))
    return rows.withColumn("exclusion_reason", reason).select(
        F.col("trade_date").alias("snapshot_date"), F.lit(universe_name).alias("universe_name"), "instrument_id", "symbol",
        "name_kr", "market_code", "asset_type", F.col("exclusion_reason").isNull().alias("included_flag"), "exclusion_reason")


def universe_members(snapshot: DataFrame) -> DataFrame:
    """(snapshot_date, instrument_id) of the included instruments."""
    return snapshot.where(F.col("included_flag")).select("snapshot_date", "instrument_id")
