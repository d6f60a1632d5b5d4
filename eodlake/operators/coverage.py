"""What the stored history lacks: sessions without bars, and builds that later deliveries made stale."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eodlake.functions.events import affects_price
from eodlake.functions.parse import strip_ws
from eodlake.operators.actions import with_event_date
from eodlake.operators.merge import last_per_key
from eodlake.operators.prices import map_instruments, valid_bars

PRICE_JOB = "ingest_daily_price_raw"
COMPARED = ["open", "high", "low", "close", "volume", "turnover"]


def bar_days(normalized: DataFrame, instruments: DataFrame) -> DataFrame:
    """Each date on which an instrument has a valid bar, once however often the bar was sent."""
    mapped = map_instruments(valid_bars(normalized).select("symbol", "market_code", "asset_type", "trade_date").distinct(), instruments)
    return mapped.where("instrument_id is not null").select("instrument_id", "market_code", "trade_date")


def numbered_sessions(calendar_rows: DataFrame, last_date) -> DataFrame:
    """Open days of the calendar feed up to last_date, numbered from 1; the last valid record of a day decides."""
    valid = calendar_rows.where("error_count = 0").select("trade_date", "is_open", "response_id", "position")
    days = last_per_key(valid, ["trade_date"], ["response_id", "position"])
    # One row a day for the whole exchange, so one task can number them.
    return days.where(F.col("is_open") & (F.col("trade_date") <= F.lit(last_date).cast("date"))).select(
        "trade_date", F.row_number().over(Window.orderBy("trade_date")).alias("no"))


def price_gap_ranges(bars: DataFrame, instruments: DataFrame, sessions: DataFrame) -> DataFrame:
    """Unbroken runs of sessions on which a listed instrument has no bar.

    ``bars`` is :func:`bar_days` and ``sessions`` :func:`numbered_sessions`. An instrument is expected from its listing
    date, else its first bar, else the first session. Gaps are read off between neighbouring bars by session number, so
    the work grows with the bars and not with instruments times days. market_missing counts the sessions of a gap on
    which the whole market has no bar.
    """
    first, count = sessions.agg(F.min("trade_date"), F.count(F.lit(1))).first()
    numbers = F.broadcast(sessions)  # one row a session
    has_bar = bars.join(numbers, "trade_date")
    before = F.coalesce(F.date_add(F.lag("trade_date").over(Window.orderBy("no")), 1), F.col("trade_date"))
    reached = sessions.select("trade_date", before.alias("_after"), F.col("no").alias("_first"))
    next_session = F.broadcast(reached.select(F.explode(F.sequence("_after", "trade_date")).alias("_from"), "_first"))
    first_bars = bars.groupBy("instrument_id").agg(F.min("trade_date").alias("_first_bar"))
    expected = (instruments.select("instrument_id", "market_code", "listing_date").join(first_bars, "instrument_id", "left")
                .withColumn("_from", F.greatest(F.coalesce("listing_date", "_first_bar"), F.lit(first).cast("date")))
                .join(next_session, "_from").select("instrument_id", "market_code", "_first"))
    edges = expected.select("instrument_id", F.explode(F.array(F.col("_first") - 1, F.lit(count + 1).cast("int"))).alias("no"))
    inside = (has_bar.join(expected.select("instrument_id", "_first"), "instrument_id").where(F.col("no") >= F.col("_first"))
              .select("instrument_id", "no"))
    following = F.lead("no").over(Window.partitionBy("instrument_id").orderBy("no"))
    gaps = (edges.unionByName(inside).withColumn("_next", following).where(F.col("_next") > F.col("no") + 1)
            .select("instrument_id", (F.col("no") + 1).alias("_start"), (F.col("_next") - 1).alias("_end")))
    market_days = has_bar.groupBy("market_code", "no").agg(F.lit(1).alias("_seen"))
    markets = instruments.select("market_code").distinct().select("market_code", F.explode(F.sequence(F.lit(0), F.lit(count))).alias("no"))
    so_far = Window.partitionBy("market_code").orderBy("no").rowsBetween(Window.unboundedPreceding, 0)
    # One row a market and session.
    missing = markets.join(market_days, ["market_code", "no"], "left").select("market_code", "no", F.sum(
        F.when(F.col("_seen").isNull() & (F.col("no") > 0), 1).otherwise(0)).over(so_far).alias("_missing"))

    def at(place: str, *columns) -> DataFrame:
        return F.broadcast(missing.join(numbers, "no", "left").select("market_code", F.col("no").alias(place), *columns))

    with_start = (gaps.join(expected.select("instrument_id", "market_code"), "instrument_id")
                  .join(F.broadcast(sessions.select(F.col("no").alias("_start"), F.col("trade_date").alias("gap_start"))), "_start")
                  .withColumn("_before", F.col("_start") - 1))
    return (with_start.join(at("_before", F.col("_missing").alias("_missing_before")), ["market_code", "_before"])
            .join(at("_end", "_missing", F.col("trade_date").alias("gap_end")), ["market_code", "_end"])
            .select("instrument_id", "gap_start", "gap_end", (F.col("_end") - F.col("_before")).cast("long").alias("sessions"),
                    (F.col("_missing") - F.col("_missing_before")).alias("market_missing"), (F.col("_end") == count).alias("still_open")))


def built_dates(ledger: DataFrame) -> DataFrame:
    """When each target date's bars were last loaded with success."""
    done = F.upper(strip_ws(F.col("status"))).isin("SUCCESS", "WARNING")
    return (ledger.where((F.col("job_name") == PRICE_JOB) & done & F.col("target_date").isNotNull())
            .groupBy(F.col("target_date").alias("trade_date")).agg(F.max_by("started_at", "ingest_run_id").alias("built_at")))


def stale_build_dates(normalized: DataFrame, instruments: DataFrame, events: DataFrame, built: DataFrame, ready: DataFrame) -> DataFrame:
    """Built dates for which bars or price-changing events arrived after the build and changed something.

    ``normalized`` has received_at, and ``built`` is :func:`built_dates`. The bar that a build saw is the last one
    received by then. Bars sent again unchanged make no date stale.
    """
    built = F.broadcast(built)  # one row a date
    bars = map_instruments(normalized.where("batch_ok"), instruments).where("instrument_id is not null").join(built, "trade_date")
    arrival, values = F.struct("response_id", "seq"), F.struct(*COMPARED)
    seen = F.col("received_at") <= F.col("built_at")
    both = bars.groupBy("trade_date", "instrument_id").agg(
        F.max_by(values, F.when(seen, arrival)).alias("_built"), F.max(seen).alias("_has_built"), F.max_by(values, arrival).alias("_current"))
    changes = both.groupBy("trade_date").agg(
        F.count_if(~F.col("_has_built")).alias("new_bars"),
        F.count_if(F.col("_has_built") & ~F.col("_built").eqNullSafe(F.col("_current"))).alias("changed_bars"))
    dated = (with_event_date(events).where(affects_price(F.col("event_type")) & (F.col("ratio_value") > 0) & F.col("event_date").isNotNull())
             .groupBy("event_date", "created_at").agg(F.count(F.lit(1)).alias("_n")))
    late = (dated.join(built, (F.col("event_date") <= F.col("trade_date")) & (F.col("created_at") > F.col("built_at")))
            .groupBy("trade_date").agg(F.sum("_n").alias("late_events")))
    marked = ready.where("research_ready").select("trade_date").distinct().withColumn("_ready", F.lit(True))
    counts = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("new_bars", "changed_bars", "late_events")]
    return (built.join(changes, "trade_date", "left").join(late, "trade_date", "left").join(marked, "trade_date", "left")
            .select("trade_date", "built_at", *counts, F.col("_ready").isNotNull().alias("marked_ready"))
            .where("new_bars + changed_bars + late_events > 0"))
