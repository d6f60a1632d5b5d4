"""Daily bars: delivery resolution, instrument mapping, ingestion and feed reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eodlake.functions.dates import date_col
from eodlake.functions.parse import strip_ws
from eodlake.operators.instruments import INSTRUMENT_KEY

BAR_VALUES = ["asset_type", "open", "high", "low", "close", "volume", "turnover", "market_cap",
              "shares_outstanding"]
BAR_KEY = ["trade_date", "symbol", "market_code"]
CURRENT_VALUES = ["market_code", "open", "high", "low", "close", "volume", "turnover", "market_cap",
                  "shares_outstanding", "response_id", "seq"]
DATA_SOURCE = "KRX"


def valid_bars(normalized: DataFrame) -> DataFrame:
    return normalized.where(F.col("error_count") == 0)


def latest_price_bar(normalized: DataFrame, with_arrival: bool = False) -> DataFrame:
    """The last delivered valid bar per (trade_date, symbol, market_code), with delivery counts.

    Validity enters the aggregate as a condition rather than a filter: a filter on
    ``error_count`` would be pushed below the parsing projection and re-run the
    parse. ``max_by`` over the arrival order is a partial aggregate, so re-sent
    snapshots of a hot symbol are combined map-side before the shuffle.
    """
    valid = F.col("error_count") == 0
    arrival = F.when(valid, F.struct("response_id", "seq"))
    last = F.max_by(F.struct(*BAR_VALUES, "response_id", "seq"), arrival)
    agg = (normalized.groupBy(*BAR_KEY)
           .agg(last.alias("_last"), F.count_if(valid).alias("deliveries"),
                F.min(F.when(valid, F.col("requested_date"))).alias("first_requested"),
                F.max(F.when(valid, F.col("requested_date"))).alias("last_requested"))
           .where(F.col("deliveries") > 0))
    cols = [*BAR_KEY, *[F.col(f"_last.{c}").alias(c) for c in BAR_VALUES], "deliveries", "first_requested",
            "last_requested"]
    if with_arrival:
        cols += [F.col("_last.response_id").alias("response_id"), F.col("_last.seq").alias("seq")]
    return agg.select(*cols)


def late_delivery_report(normalized: DataFrame) -> DataFrame:
    """Per requested date: bars for earlier trade dates and how many changed the close.

    A late row's close is compared with the close of the latest earlier arrival of
    its key. Copies of a row arrive together, so they are counted into one row
    first: each counts as changed if that row does, and the window has fewer rows.
    """
    rows = (valid_bars(normalized).groupBy(*BAR_KEY, "response_id", "seq", "requested_date", "close")
            .agg(F.count(F.lit(1)).alias("_copies")))
    w = Window.partitionBy(*BAR_KEY).orderBy("response_id", "seq")
    prior = rows.withColumn("_prev_close", F.lag("close").over(w)).withColumn(
        "_has_prev", F.lag(F.lit(1)).over(w).isNotNull())
    late = prior.where(F.col("trade_date") < F.col("requested_date"))
    changed = F.col("_has_prev") & ~F.col("close").eqNullSafe(F.col("_prev_close"))
    return (late.groupBy("requested_date")
            .agg(F.sum("_copies").alias("late_rows"),
                 F.count_distinct(F.struct(*BAR_KEY)).alias("late_keys"),
                 F.sum(F.when(changed, F.col("_copies")).otherwise(0)).alias("changed_close"),
                 F.max(F.datediff("requested_date", "trade_date")).cast("int").alias("max_lag_days")))


def map_instruments(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Attach ``instrument_id`` on the exact (symbol, market_code, asset_type) key; NULL when unmapped.

    The instrument side is a dimension (one row per listing), so adaptive
    execution broadcasts it; the bar side is never shuffled for it.
    """
    keys = instruments.select(*INSTRUMENT_KEY, "instrument_id")
    return bars.join(keys, INSTRUMENT_KEY, "left")


def in_requested_range(df: DataFrame, start=None, end=None) -> DataFrame:
    if start is not None:
        df = df.where(F.col("requested_date") >= date_col(start))
    if end is not None:
        df = df.where(F.col("requested_date") <= date_col(end))
    return df


def ingest_daily_price_raw(normalized: DataFrame, instruments: DataFrame, run_ts,
                           start=None, end=None) -> DataFrame:
    """Mapped bars of accepted batches requested in start..end; no deduplication, no date filter."""
    accepted = in_requested_range(normalized, start, end).where(F.col("batch_ok"))
    mapped = map_instruments(accepted, instruments).where(F.col("instrument_id").isNotNull())
    return mapped.select(
        "response_id", "seq", "requested_date", "trade_date", "instrument_id", "market_code", "open", "high",
        "low", "close", "volume", "turnover", "market_cap", "shares_outstanding",
        F.lit(DATA_SOURCE).alias("data_source"), F.lit(run_ts).cast("timestamp").alias("ingested_at"))


def delivered_bars(raw: DataFrame) -> DataFrame:
    """The last delivered bar of each instrument, trade date and requested date, with its number of deliveries."""
    return (raw.groupBy("trade_date", "instrument_id", "requested_date")
            .agg(F.max_by(F.struct(*CURRENT_VALUES), F.struct("response_id", "seq")).alias("last"),
                 F.count_distinct("response_id", "seq").alias("deliveries"))
            .select("trade_date", "instrument_id", "requested_date", "last.*", "deliveries"))


def current_daily_bars(delivered: DataFrame) -> DataFrame:
    """One bar per trade date and instrument: its last delivery, whichever requested dates brought it."""
    return (delivered.groupBy("trade_date", "instrument_id")
            .agg(F.max_by(F.struct(*CURRENT_VALUES), F.struct("response_id", "seq")).alias("last"),
                 F.sum("deliveries").alias("deliveries"), F.min("requested_date").alias("first_requested"),
                 F.max("requested_date").alias("last_requested"))
            .select("trade_date", "instrument_id", "last.*", "deliveries", "first_requested", "last_requested"))


def ingest_index_daily(normalized_index: DataFrame, run_ts, start=None, end=None) -> DataFrame:
    """Index bars of accepted batches requested in start..end, stamped with source and time."""
    accepted = in_requested_range(normalized_index, start, end).where(F.col("batch_ok"))
    return accepted.select(
        "response_id", "requested_date", "trade_date", "index_code", "index_name", "index_family", "open", "high",
        "low", "close", "volume", "turnover", F.lit(DATA_SOURCE).alias("data_source"),
        F.lit(run_ts).cast("timestamp").alias("ingested_at"))


def unmapped_price_symbols(normalized: DataFrame, instruments: DataFrame) -> DataFrame:
    """Delivered keys of valid rows that match no active tradable instrument, per requested date."""
    unmapped = map_instruments(valid_bars(normalized), instruments).where(F.col("instrument_id").isNull())
    return (unmapped.groupBy("requested_date", *INSTRUMENT_KEY)
            .agg(F.count(F.lit(1)).alias("rows"), F.min("trade_date").alias("first_trade_date"),
                 F.max("trade_date").alias("last_trade_date")))


def recover_unmapped_prices(normalized: DataFrame, instruments: DataFrame) -> DataFrame:
    """Valid bars that match no instrument as delivered, looked up again by their repaired symbol and market.

    Repairs take off outer white space, write the market in upper case and fill a shorter number up to six digits.
    The asset type is ignored then, so a bar can fit several instruments: outcome tells recovered, ambiguous and
    unknown ones apart. fills_gap is true for a recovered bar whose instrument has no other valid bar on the date.
    """
    mapped = map_instruments(valid_bars(normalized), instruments)
    unmapped = mapped.where(F.col("instrument_id").isNull()).drop("instrument_id").dropDuplicates(["response_id", "seq"])
    stripped = strip_ws(F.col("symbol"))
    repaired = unmapped.withColumn(
        "_symbol", F.when(stripped.rlike("^[0-9]{1,5}$"), F.lpad(stripped, 6, "0")).otherwise(stripped)).withColumn(
        "_market", F.upper(strip_ws(F.col("market_code"))))
    candidates = instruments.groupBy(F.col("symbol").alias("_symbol"), F.col("market_code").alias("_market")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("instrument_id").alias("_id"))
    outcome = F.when(F.col("_n") == 1, F.lit("recovered")).when(F.col("_n") > 1, F.lit("ambiguous")).otherwise(F.lit("unknown"))
    found = (repaired.join(candidates, ["_symbol", "_market"], "left").withColumn("outcome", outcome)
             .withColumn("instrument_id", F.when(F.col("_n") == 1, F.col("_id"))))
    delivered = mapped.where(F.col("instrument_id").isNotNull()).select("instrument_id", "trade_date").distinct()
    return found.join(delivered.withColumn("_has_bar", F.lit(True)), ["instrument_id", "trade_date"], "left").select(
        "response_id", "seq", "requested_date", "trade_date", "symbol", "market_code", "asset_type", "open", "high", "low",
        "close", "volume", "turnover", "instrument_id", "outcome",
        ((F.col("outcome") == "recovered") & F.col("_has_bar").isNull()).alias("fills_gap"))


def price_ingest_summary(normalized: DataFrame, instruments: DataFrame) -> DataFrame:
    """Mapped, unmapped and rejected delivered rows per requested date and market as delivered."""
    mapped = map_instruments(normalized, instruments)
    ok = F.col("batch_ok")
    grouped = (mapped.groupBy("requested_date", "market_code")
               .agg(F.count_if(ok & F.col("instrument_id").isNotNull()).alias("mapped_rows"),
                    F.count_if(ok & F.col("instrument_id").isNull()).alias("unmapped_rows"),
                    F.count_distinct(F.when(ok, F.col("instrument_id"))).alias("distinct_instruments"),
                    F.count_if(~ok).alias("rejected_rows"),
                    F.count_if(ok).alias("_accepted")))
    return grouped.where(F.col("_accepted") > 0).drop("_accepted")


def index_ingest_summary(normalized_index: DataFrame) -> DataFrame:
    """Accepted, rejected and late index rows per requested date and family as delivered."""
    ok = F.col("batch_ok")
    return (normalized_index.groupBy("requested_date", "index_family")
            .agg(F.count_if(ok).alias("rows"),
                 F.count_distinct(F.when(ok, F.col("index_code"))).alias("codes"),
                 F.count_if(~ok).alias("rejected"),
                 F.count_if(ok & (F.col("trade_date") < F.col("requested_date"))).alias("late")))
