"""Backtests of portfolios that are formed from the investable universe."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUANTILES = 5


def momentum_quintile_backtest(universe: DataFrame, series: DataFrame, returns: DataFrame) -> DataFrame:
    """Equal-weight portfolios by 60-row return, formed on the last universe date of each month and held to the next.

    ``series`` has the adjusted closes and ``returns`` ret_60d. A member that stops trading leaves at its last
    price. Quintile 1 holds the weakest. The last formation date has no next one, and so no rows.
    """
    included = universe.where("included_flag").select(F.col("snapshot_date").alias("trade_date"), "instrument_id")
    ends = included.groupBy(F.trunc("trade_date", "month").alias("_month")).agg(F.max("trade_date").alias("formation_date"))
    # One row a month, so small enough to broadcast and to order in one task.
    periods = F.broadcast(ends.select("formation_date", F.lead("formation_date").over(Window.orderBy("formation_date")).alias("_next"))
                          .where("_next is not null"))
    formed = (included.join(periods, F.col("trade_date") == F.col("formation_date"))
              .join(returns.where("ret_60d is not null").select("instrument_id", "trade_date", "ret_60d"), ["instrument_id", "trade_date"])
              .join(series.where("adj_close > 0").select("instrument_id", "trade_date", F.col("adj_close").alias("_entry")),
                    ["instrument_id", "trade_date"]))
    on_date = Window.partitionBy("formation_date")
    rank = F.row_number().over(on_date.orderBy(F.round("ret_60d", 10), "instrument_id"))
    ranked = formed.withColumn("_rank", rank).withColumn("_size", F.count(F.lit(1)).over(on_date)).withColumn(
        "quintile", (1 + F.floor(QUANTILES * (F.col("_rank") - 1) / F.col("_size"))).cast("int"))
    # Every date lies in one holding period, so the exit needs no search through the history.
    days = series.select("trade_date").distinct().join(
        periods, (F.col("trade_date") > F.col("formation_date")) & (F.col("trade_date") <= F.col("_next")))
    exits = (series.join(F.broadcast(days.select("trade_date", "formation_date")), "trade_date")
             .groupBy("instrument_id", "formation_date").agg(F.max_by("adj_close", "trade_date").alias("_exit")))
    held = ranked.join(exits, ["instrument_id", "formation_date"], "left").withColumn(
        "_return", F.coalesce("_exit", "_entry") / F.col("_entry") - 1)
    per_quintile = held.groupBy("formation_date", "quintile").agg(
        F.count(F.lit(1)).alias("members"), F.avg("_return").alias("ret"))
    so_far = Window.partitionBy("quintile").orderBy("formation_date").rowsBetween(Window.unboundedPreceding, 0)
    return per_quintile.withColumn("growth", F.product(1 + F.col("ret")).over(so_far))
