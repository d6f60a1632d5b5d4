"""Rolling research features over the adjusted close panel.

Windows count rows, not days, within one instrument
(``partitionBy(instrument_id).orderBy(trade_date)``); a partition is one
instrument's history, a few hundred rows a year. Spark evaluates partial frames,
so every rolling value carries a ``count`` guard that demands a full window of
non-NULL inputs. All windows share one partitioning and ordering, so the plan
has one exchange and one sort for the whole panel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eodlake.functions.dates import history_floor
from eodlake.operators.actions import factor_intervals, factor_on
from eodlake.operators.prices import map_instruments

RETURN_LAGS = (5, 20, 60)
WINDOW = 20



def _by_instrument() -> Window:
    return Window.partitionBy("instrument_id").orderBy("trade_date")


def close_series(latest_bars: DataFrame, instruments: DataFrame, events: DataFrame) -> DataFrame:
    """Raw and forward-adjusted close and raw turnover per instrument and date.

    ``latest_bars`` is :func:`latest_price_bar` with arrival columns. Bars map on
    the exact instrument key; the factor in force on the trade date comes from an
    as-of join against the event intervals.
    """
    mapped = map_instruments(latest_bars, instruments).where(F.col("instrument_id").isNotNull())
    one = mapped.groupBy("instrument_id", "trade_date").agg(
        F.max_by(F.struct("close", "turnover"), F.struct("response_id", "seq")).alias("_b"))
    bars = one.select("instrument_id", "trade_date", F.col("_b.close").alias("close"),
                      F.col("_b.turnover").alias("turnover"))
    with_factor = factor_on(bars, factor_intervals(events))
    return with_factor.select("instrument_id", "trade_date", "close", (F.col("close") * F.col("factor")).alias("adj_close"),
                              "turnover", "factor")


def adjusted_close_series(latest_bars: DataFrame, instruments: DataFrame, events: DataFrame) -> DataFrame:
    """Forward-adjusted close and raw turnover per instrument and date, numbered by date."""
    return close_series(latest_bars, instruments, events).drop("close").withColumn(
        "row_no", F.row_number().over(_by_instrument()).cast("int"))


def _simple_return(p: Column, base: Column) -> Column:
    return F.when(base != 0, p / base - 1)


def return_n(n: int, price: str = "adj_close") -> Column:
    return _simple_return(F.col(price), F.lag(price, n).over(_by_instrument()))


def volatility_20d(price: str = "adj_close") -> tuple[Column, Column]:
    """(one-row return, 20-row sample deviation of it) — the second needs the first as a column."""
    r = _simple_return(F.col(price), F.lag(price, 1).over(_by_instrument()))
    frame = _by_instrument().rowsBetween(-(WINDOW - 1), 0)
    vol = F.when(F.count("_r1").over(frame) == WINDOW, F.stddev_samp("_r1").over(frame))
    return r, vol


def adv_20d(turnover: str = "turnover") -> Column:
    frame = _by_instrument().rowsBetween(-(WINDOW - 1), 0)
    return F.when(F.count(turnover).over(frame) == WINDOW, F.avg(turnover).over(frame))


def breakout_20d(price: str = "adj_close") -> Column:
    frame = _by_instrument().rowsBetween(-WINDOW, -1)
    full = F.count(price).over(frame) == WINDOW
    return F.coalesce(full & (F.col(price) >= F.max(price).over(frame)), F.lit(False))


def benchmark_return_20d(index_rows: DataFrame, family: str = "KOSPI") -> DataFrame:
    """Daily benchmark series of one family and its 20-row return.

    Per date the lowest index code present wins, and among its rows the last
    delivered one gives the close. The series is one row a day for one family.
    ``bench_base_date`` is the date 20 rows back that the return reaches.
    """
    rows = index_rows.where(F.col("index_family") == F.lit(family))
    per_code = rows.groupBy("trade_date", "index_code").agg(F.max_by("close", "response_id").alias("close"))
    per_day = per_code.groupBy("trade_date").agg(
        F.min_by(F.struct("index_code", "close"), "index_code").alias("_b"))
    series = per_day.select("trade_date", F.col("_b.index_code").alias("index_code"),
                            F.col("_b.close").alias("close"), F.lit(family).alias("_family"))
    w = Window.partitionBy("_family").orderBy("trade_date")
    return series.select("trade_date", "index_code", "close",
                         _simple_return(F.col("close"), F.lag("close", WINDOW).over(w)).alias("bench_ret_20d"),
                         F.lag("trade_date", WINDOW).over(w).alias("bench_base_date"))


def with_features(series: DataFrame, benchmark: DataFrame, guard_history: bool = False) -> DataFrame:
    """Add every feature to the adjusted close series.

    With ``guard_history`` a feature that reaches back k rows is NULL (breakout
    false) when that row is dated before the first day of the month six months
    earlier, which is what a build over seven calendar months of history sees.
    """
    r1, vol = volatility_20d()
    staged = series.withColumn("_r1", r1)
    cols = {f"ret_{n}d": return_n(n) for n in RETURN_LAGS}
    cols["vol_20d"] = vol
    cols["adv_20d"] = adv_20d()
    cols["breakout_20d"] = breakout_20d()
    if guard_history:
        floor = history_floor(F.col("trade_date"))
        reach = {"ret_5d": 5, "ret_20d": 20, "ret_60d": 60, "vol_20d": 20, "adv_20d": WINDOW - 1,
                 "breakout_20d": WINDOW}
        for name, k in reach.items():
            ok = F.lag("trade_date", k).over(_by_instrument()) >= floor
            if name == "breakout_20d":
                cols[name] = F.coalesce(ok, F.lit(False)) & cols[name]
            else:
                cols[name] = F.when(ok, cols[name])
    staged = staged.select("*", *[c.alias(n) for n, c in cols.items()])
    # One benchmark row per trading day: bounded by the calendar, safe to broadcast.
    bench = F.broadcast(benchmark.select("trade_date", "bench_ret_20d", "bench_base_date"))
    out = staged.join(bench, "trade_date", "left")
    rs = F.col("ret_20d") - F.col("bench_ret_20d")
    if guard_history:
        rs = F.when(F.col("bench_base_date") >= history_floor(F.col("trade_date")), rs)
    out = out.withColumn("relative_strength", rs)
    return out.drop("_r1", "bench_ret_20d", "bench_base_date")


def feature_panel(series: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All features for every instrument and date, without universe or history limits."""
    out = with_features(series, benchmark)
    return out.select("instrument_id", "trade_date", "adj_close", "ret_5d", "ret_20d", "ret_60d", "vol_20d",
                      "adv_20d", "breakout_20d", "relative_strength")


def build_feature_snapshot(series: DataFrame, benchmark: DataFrame, members: DataFrame,
                           feature_set_name: str = "core_v1") -> DataFrame:
    """Features of the universe members of each date, as seen from seven months of history.

    Windows run once over the whole panel, then members are selected by
    (date, instrument); membership on earlier dates does not matter.
    """
    out = with_features(series, benchmark, guard_history=True)
    chosen = out.join(members.select(F.col("snapshot_date").alias("trade_date"), "instrument_id"),
                      ["trade_date", "instrument_id"], "left_semi")
    return chosen.select(
        F.col("trade_date").alias("snapshot_date"), F.lit(feature_set_name).alias("feature_set_name"),
        "instrument_id", "ret_5d", "ret_20d", "ret_60d", "vol_20d", "adv_20d", "breakout_20d",
        F.col("relative_strength").alias("relative_strength_vs_benchmark"))

