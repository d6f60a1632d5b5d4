"""Performance measured against an index: around corporate actions, and of ETFs that track one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eodlake.functions.events import factor_event_type
from eodlake.functions.parse import strip_ws

#: Rows before and after an event that a study covers.
REACH = 10


def _change(name: str) -> Column:
    """Relative change since the instrument's row before; NULL if one of the two values is missing or 0."""
    before = F.lag(name).over(Window.partitionBy("instrument_id").orderBy("trade_date"))
    return F.when((F.col(name) != 0) & (before != 0), F.col(name) / before - 1)


def event_anchors(events: DataFrame) -> DataFrame:
    """The announcement and the ex-date (else the effective date) of each event; repeats of one are one."""
    anchors = F.array(F.struct(F.lit("announce").alias("anchor"), F.col("announce_date").alias("date")),
                      F.struct(F.lit("ex").alias("anchor"), F.coalesce("ex_date", "effective_date").alias("date")))
    return (events.select("instrument_id", factor_event_type(F.col("event_type")).alias("event_type"), F.inline(anchors))
            .where("date is not null").distinct())


def corporate_action_event_study(series: DataFrame, events: DataFrame, benchmark: DataFrame, reach: int = REACH) -> DataFrame:
    """Mean return in excess of the benchmark on each row around corporate actions, by type and anchor.

    ``series`` has adj_close and row_no, ``benchmark`` a close a date. Day 0 is the instrument's first row on or after
    the event. It is found once per event; the rows around it follow from their numbers.
    """
    by_date = Window.partitionBy("instrument_id").orderBy("trade_date")
    index = F.broadcast(benchmark.select("trade_date", F.col("close").alias("_index")))  # one row a date
    rows = series.join(index, "trade_date", "left").select(
        "instrument_id", "trade_date", "row_no", (_change("adj_close") - _change("_index")).alias("excess"),
        F.coalesce(F.date_add(F.lag("trade_date").over(by_date), 1), F.col("trade_date")).alias("_from"))
    zero = event_anchors(events).alias("e").join(
        rows.select("instrument_id", "trade_date", "row_no", "_from").alias("r"),
        (F.col("e.instrument_id") == F.col("r.instrument_id")) & F.col("e.date").between(F.col("r._from"), F.col("r.trade_date")))
    around = zero.select("e.instrument_id", "event_type", "anchor", "row_no", F.explode(
        F.sequence(F.lit(-reach), F.lit(reach))).alias("day")).withColumn("row_no", F.col("row_no") + F.col("day"))
    per_day = (around.join(rows.where("excess is not null").select("instrument_id", "row_no", "excess"), ["instrument_id", "row_no"])
               .groupBy("event_type", "anchor", "day")
               .agg(F.count(F.lit(1)).alias("events"), F.avg("excess").alias("mean_excess"), F.stddev_samp("excess").alias("sd_excess")))
    so_far = Window.partitionBy("event_type", "anchor").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.withColumn("cum_excess", F.sum("mean_excess").over(so_far))


def tracked_indexes(etfs: DataFrame, index_rows: DataFrame) -> DataFrame:
    """ETFs with the code of the index that they name; outer white space and case don't matter, and the lowest code counts."""
    def plain(name: str) -> Column:
        return F.upper(strip_ws(F.col(name)))

    codes = index_rows.groupBy(plain("index_name").alias("_name")).agg(F.min("index_code").alias("index_code"))
    return etfs.withColumn("_name", plain("underlying_index")).join(codes, "_name").select(
        "instrument_id", "index_code", "leverage_type", "expense_ratio")


def etf_tracking_error(series: DataFrame, etfs: DataFrame, index_rows: DataFrame) -> DataFrame:
    """Each ETF's yearly difference from its index, the deviation of daily differences, and the sensitivity to the index.

    ``series`` has the adjusted closes. Both returns run between the ETF's own rows, so a session that the ETF misses is
    missed by the index too. The last delivery of an index bar counts.
    """
    closes = index_rows.groupBy("index_code", "trade_date").agg(F.max_by("close", "response_id").alias("_index"))
    rows = series.join(tracked_indexes(etfs, index_rows), "instrument_id").join(closes, ["index_code", "trade_date"], "left")
    pairs = rows.select("instrument_id", F.year("trade_date").alias("year"), "index_code", "leverage_type", "expense_ratio",
                        _change("adj_close").alias("_etf"), _change("_index").alias("_bench")).where("_etf is not null and _bench is not null")
    varies = F.min("_bench") < F.max("_bench")
    return pairs.groupBy("instrument_id", "year", "index_code", "leverage_type", "expense_ratio").agg(
        F.count(F.lit(1)).alias("days"), (F.product(1 + F.col("_etf")) - F.product(1 + F.col("_bench"))).alias("tracking_difference"),
        F.stddev_samp(F.col("_etf") - F.col("_bench")).alias("tracking_error"),
        F.when(varies, F.regr_slope("_etf", "_bench")).alias("beta"))
