"""Returns that hold up in research: with dividends, checked against corporate actions, and as known at the time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eodlake.functions.events import factor_event_type
from eodlake.operators.actions import factor_intervals, factor_on, qualifying_events
from eodlake.operators.features import return_n
from eodlake.operators.prices import BAR_KEY, map_instruments, valid_bars

PRICE_JUMP = 0.30
#: Rows back of the returns that are compared with what was known.
KNOWN_LAGS = (5, 20)
TOLERANCE = 1e-9


def _by_date() -> Window:
    return Window.partitionBy("instrument_id").orderBy("trade_date")


def _on_next_row(events: DataFrame, rows: DataFrame) -> DataFrame:
    """Each event with the first row of its instrument on or after event_date, unless that is its very first row.

    ``rows`` has prev_trade_date. The join is on the instrument with a range of dates; an instrument has few events.
    """
    gaps = rows.select("instrument_id", "trade_date", "prev_trade_date").alias("g")
    inside = ((F.col("e.instrument_id") == F.col("g.instrument_id")) & (F.col("e.event_date") > F.col("g.prev_trade_date"))
              & (F.col("e.event_date") <= F.col("g.trade_date")))
    return events.alias("e").join(gaps, inside).select("e.*", "g.trade_date")


def cash_dividends(events: DataFrame) -> DataFrame:
    """Paid dividends by ex date, else effective date; repeats of one count once."""
    return (events.where((factor_event_type(F.col("event_type")) == F.lit("DIVIDEND_CASH")) & (F.col("cash_value") > 0))
            .select("instrument_id", F.coalesce("ex_date", "effective_date").alias("event_date"), "cash_value")
            .where(F.col("event_date").isNotNull()).distinct())


def total_return_series(series: DataFrame, events: DataFrame) -> DataFrame:
    """Index of each instrument, 100 on its first row, that reinvests dividends on the row they belong to.

    A dividend belongs to the first row on or after its date. Between dividends the index moves exactly as the
    adjusted close: it is the growth of that since the first row times one factor a dividend.
    """
    rows = (series.where(F.col("adj_close") > 0)
            .withColumn("prev_trade_date", F.lag("trade_date").over(_by_date())))
    paid = (_on_next_row(cash_dividends(events), rows).groupBy("instrument_id", "trade_date")
            .agg(F.sum("cash_value").cast("double").alias("dividend")))
    with_paid = rows.join(paid, ["instrument_id", "trade_date"], "left").withColumn(
        "dividend", F.coalesce("dividend", F.lit(0.0)))
    so_far = _by_date().rowsBetween(Window.unboundedPreceding, 0)
    reinvested = F.product(1 + F.col("dividend") * F.col("factor") / F.col("adj_close")).over(so_far)
    return with_paid.select("instrument_id", "trade_date", "adj_close", "dividend",
                            (100 * F.col("adj_close") / F.first("adj_close").over(so_far) * reinvested).alias("tr_index"))


def corporate_action_price_check(closes: DataFrame, events: DataFrame, limit: float = PRICE_JUMP) -> DataFrame:
    """Rows whose price jumps beyond the limit or that have price-changing events since the row before.

    ``closes`` has the raw close of each instrument and date. The verdict tells whether the events explain the
    jump: no_event, matched or mismatched.
    """
    rows = (closes.where(F.col("close") > 0).select("instrument_id", "trade_date", "close")
            .withColumn("prev_trade_date", F.lag("trade_date").over(_by_date()))
            .withColumn("prev_close", F.lag("close").over(_by_date())).where(F.col("prev_close").isNotNull()))
    expected = (_on_next_row(qualifying_events(events), rows).groupBy("instrument_id", "trade_date")
                .agg(F.count(F.lit(1)).cast("int").alias("events"), F.product("ratio").alias("expected_ratio")))
    joined = rows.join(expected, ["instrument_id", "trade_date"], "left").select(
        "instrument_id", "trade_date", "prev_trade_date", "prev_close", "close", F.coalesce("events", F.lit(0)).alias("events"),
        F.coalesce("expected_ratio", F.lit(1.0)).alias("expected_ratio"))
    moved = joined.withColumn("raw_move", F.round(F.col("close") / F.col("prev_close") - 1, 9)).withColumn(
        "adjusted_move", F.round(F.col("close") * F.col("expected_ratio") / F.col("prev_close") - 1, 9))
    verdict = (F.when(F.col("events") == 0, F.lit("no_event"))
               .when(F.abs("adjusted_move") <= limit, F.lit("matched")).otherwise(F.lit("mismatched")))
    return moved.where((F.col("events") > 0) | (F.abs("raw_move") > limit)).withColumn("verdict", verdict)


def bar_versions(normalized: DataFrame, instruments: DataFrame, events: DataFrame) -> DataFrame:
    """Adjusted closes with the days on which each was the known one: known_from, and known_to (the first day after).

    Requested dates are the days on which something became known. On each the last-delivered bar so far counts; a
    delivery that changes neither the close nor the asset type starts no new version. known_to is NULL for what
    still holds.
    """
    arrival = F.struct("response_id", "seq")
    per_day = (valid_bars(normalized).groupBy(*BAR_KEY, "requested_date")
               .agg(F.max(arrival).alias("_arrival"), F.max_by(F.struct("asset_type", "close"), arrival).alias("_bar")))
    w = Window.partitionBy(*BAR_KEY).orderBy("requested_date")
    newest = per_day.withColumn("_newest", F.max("_arrival").over(w)).where(F.col("_arrival") == F.col("_newest"))
    changed = newest.withColumn("_before", F.lag("_bar").over(w)).where(~F.col("_bar").eqNullSafe(F.col("_before")))
    versions = changed.select(*BAR_KEY, "_bar.*", F.col("requested_date").alias("known_from"),
                              F.lead("requested_date").over(w).alias("known_to"))
    mapped = map_instruments(versions, instruments).where(F.col("instrument_id").isNotNull())
    return factor_on(mapped, factor_intervals(events)).select(
        "instrument_id", "trade_date", "known_from", "known_to", (F.col("close") * F.col("factor")).alias("adj_close"))


def restated_returns(versions: DataFrame) -> DataFrame:
    """Returns that later deliveries changed: as known on the day itself, and as they are now.

    ``versions`` is :func:`bar_versions`. A return can only have changed if a bar among the rows that it spans was
    still to change, so just those days are computed again. For them the known rows before are looked up by their
    position, never the whole history.
    """
    final = F.max(F.when(F.col("known_to").isNull(), F.col("adj_close")))
    bars = versions.groupBy("instrument_id", "trade_date").agg(
        final.alias("adj_close"), F.max(F.col("known_to").isNull()).alias("_holds"),
        F.max(F.coalesce("known_to", "known_from")).alias("_settled"))
    so_far = _by_date().rowsBetween(Window.unboundedPreceding, 0)
    late = F.col("_settled") > F.col("trade_date")
    placed = (bars.withColumn("_at", F.row_number().over(_by_date()))
              .withColumn("_no", F.sum(F.col("_holds").cast("int")).over(so_far))
              .withColumn("_odd", F.sum((late | ~F.col("_holds")).cast("int")).over(so_far)))
    spanned = Window.partitionBy("instrument_id").orderBy("_no").rangeBetween(-max(KNOWN_LAGS), 0)
    # At most _odd of the rows before weren't known on the day, so enough known ones are among that many more.
    touched = (placed.withColumn("_last_change", F.max("_settled").over(spanned))
               .where(F.col("_holds") & (F.col("_last_change") > F.col("trade_date")))
               .select("instrument_id", F.col("trade_date").alias("_day"), F.explode(F.sequence(
                   F.greatest(F.lit(1), F.col("_at") - F.col("_odd") - max(KNOWN_LAGS)), F.col("_at"))).alias("_at")))
    history = versions.join(placed.select("instrument_id", "trade_date", "_at"), ["instrument_id", "trade_date"])
    on_day = (F.col("known_from") <= F.col("_day")) & (F.col("known_to").isNull() | (F.col("known_to") > F.col("_day")))
    seen = touched.join(history, ["instrument_id", "_at"], "left").groupBy("instrument_id", "_day").agg(F.sort_array(
        F.collect_list(F.when(on_day, F.struct("trade_date", "adj_close"))), asc=False).alias("_rows"))

    def known(lag: int) -> Column:
        price, base = F.get("_rows", F.lit(0)), F.get("_rows", F.lit(lag))["adj_close"]
        return F.when((price["trade_date"] == F.col("_day")) & (base != 0), price["adj_close"] / base - 1).alias(f"known_{lag}d")

    now = placed.where("_holds").select("instrument_id", "trade_date", *[return_n(lag).alias(f"final_{lag}d") for lag in KNOWN_LAGS])
    both = now.join(seen.select("instrument_id", F.col("_day").alias("trade_date"), *[known(lag) for lag in KNOWN_LAGS]),
                    ["instrument_id", "trade_date"])
    differs = F.lit(False)
    for lag in KNOWN_LAGS:
        old, new = F.col(f"known_{lag}d"), F.col(f"final_{lag}d")
        differs = differs | (old.isNull() != new.isNull()) | F.coalesce(F.abs(old - new) > TOLERANCE, F.lit(False))
    return both.where(differs).select("instrument_id", "trade_date", *[f"{kind}_{lag}d" for lag in KNOWN_LAGS for kind in ("known", "final")])
