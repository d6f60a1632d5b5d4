"""Corporate actions: type classification, as-of events, cumulative factors and the event sync."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eodlake.functions.dates import date_col
from eodlake.functions.events import UNKNOWN_TYPE, affects_price, canonical_event_type, factor_event_type
from eodlake.operators.merge import keyed_merge, last_per_key
from eodlake.operators.normalize import normalize_action_records
from eodlake.sources.feeds import unwrap_status_feed

EVENT_KEY = ["instrument_id", "event_type", "source", "announce_date", "ex_date", "effective_date"]
EVENT_COLUMNS = ["instrument_id", "event_type", "announce_date", "ex_date", "effective_date", "ratio_value",
                 "cash_value", "source", "raw_payload"]
EVENT_UPDATES = ["ratio_value", "cash_value", "raw_payload"]
DISCLOSURE_SOURCE = "DART"
ARRIVAL = ["requested_date", "response_id", "position"]


def classify_event_types(stored_events: DataFrame, disclosures: DataFrame) -> DataFrame:
    """Each distinct raw type text with its canonical type, factor type and price effect."""
    raw = (stored_events.select(F.col("event_type").alias("raw_type"))
           .unionByName(disclosures.select(F.col("event_type").alias("raw_type")))
           .where(F.col("raw_type").isNotNull()).distinct())
    return raw.select("raw_type", canonical_event_type(F.col("raw_type")).alias("canonical"),
                      factor_event_type(F.col("raw_type")).alias("factor_type"),
                      affects_price(F.col("raw_type")).alias("affects_price"))


def with_event_date(events: DataFrame) -> DataFrame:
    return events.withColumn("event_date", F.coalesce(F.col("effective_date"), F.col("ex_date")))


def events_as_of(events: DataFrame, as_of, instruments: DataFrame | None = None) -> DataFrame:
    """Stored events taking effect (effective date, else ex date) on or before ``as_of``."""
    out = with_event_date(events).where(F.col("event_date") <= date_col(as_of))
    if instruments is not None:
        out = out.join(instruments.select("instrument_id").distinct(), "instrument_id", "left_semi")
    return out.select("instrument_id", "event_type", "announce_date", "ex_date", "effective_date", "event_date",
                      "ratio_value", "cash_value")


def qualifying_events(events: DataFrame) -> DataFrame:
    """Dated events with a price-affecting type and a positive ratio."""
    return (with_event_date(events)
            .where(F.col("event_date").isNotNull() & affects_price(F.col("event_type"))
                   & (F.col("ratio_value") > 0))
            .select("instrument_id", "event_date", F.col("ratio_value").cast("double").alias("ratio")))


def cumulative_factor_as_of(events: DataFrame, as_of) -> DataFrame:
    """Product and count of qualifying ratios on or before ``as_of`` per instrument; 1.0 and 0 without."""
    instruments = events.select("instrument_id").distinct()
    steps = (qualifying_events(events).where(F.col("event_date") <= date_col(as_of))
             .groupBy("instrument_id").agg(F.product("ratio").alias("factor"),
                                           F.count(F.lit(1)).alias("event_count")))
    return (instruments.join(steps, "instrument_id", "left")
            .select("instrument_id", F.coalesce("factor", F.lit(1.0)).alias("factor"),
                    F.coalesce("event_count", F.lit(0)).cast("int").alias("event_count")))


def factor_intervals(events: DataFrame) -> DataFrame:
    """Cumulative factor of each instrument as intervals ``[valid_from, valid_to)``.

    Qualifying events are folded per instrument and event date, then a running
    product and count over the instrument's dates give the factor in force from
    each date until the next. One partition per instrument: a few rows each.
    """
    per_day = (qualifying_events(events).groupBy("instrument_id", "event_date")
               .agg(F.product("ratio").alias("_p"), F.count(F.lit(1)).alias("_n")))
    w = Window.partitionBy("instrument_id").orderBy("event_date")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select(
        "instrument_id", F.col("event_date").alias("valid_from"),
        F.lead("event_date").over(w).alias("valid_to"),
        F.product("_p").over(running).alias("factor"),
        F.sum("_n").over(running).cast("int").alias("event_count"))


def factor_on(rows: DataFrame, intervals: DataFrame, date_name: str = "trade_date") -> DataFrame:
    """Attach the factor in force on each row's date (1.0 and 0 when none): an as-of join.

    Equi-join on instrument plus a range condition on the date; the interval side
    is one row per instrument and event date, so it is broadcast when small.
    """
    iv = intervals.alias("_iv")
    r = rows.alias("_r")
    cond = ((F.col(f"_r.instrument_id") == F.col("_iv.instrument_id"))
            & (F.col(f"_r.{date_name}") >= F.col("_iv.valid_from"))
            & (F.col("_iv.valid_to").isNull() | (F.col(f"_r.{date_name}") < F.col("_iv.valid_to"))))
    return (r.join(iv, cond, "left")
            .select("_r.*", F.coalesce(F.col("_iv.factor"), F.lit(1.0)).alias("factor"),
                    F.coalesce(F.col("_iv.event_count"), F.lit(0)).cast("int").alias("event_count")))


# -- disclosure sync --------------------------------------------------------------------------

def disclosure_records(action_feed: DataFrame, **status_options) -> DataFrame:
    """All action-feed responses unwrapped and typed; failed responses keep one row with ok false."""
    unwrapped = unwrap_status_feed(action_feed, **status_options)
    typed = normalize_action_records(unwrapped.where("ok")).withColumn("ok", F.lit(True))
    failed = (unwrapped.where(~F.col("ok"))
              .select("response_id", "requested_date", "position", F.lit(False).alias("ok")))
    return typed.unionByName(failed, allowMissingColumns=True)


def failed_days(records: DataFrame) -> DataFrame:
    """Requested days with an unusable response or a record with errors."""
    bad = ~F.col("ok") | (F.coalesce(F.col("error_count"), F.lit(0)) > 0)
    return records.where(bad).select("requested_date").distinct()


def mapped_disclosures(records: DataFrame, preferred: DataFrame, days: DataFrame) -> DataFrame:
    """Records of the non-failed days among ``days``, mapped by exact symbol to the preferred instrument.

    Output keeps unmapped records with a NULL instrument_id, plus the canonical
    type and source, in arrival order columns.
    """
    good = (records.where("ok")
            .join(days.select(F.col("trade_date").alias("requested_date")), "requested_date", "left_semi")
            .join(failed_days(records), "requested_date", "left_anti"))
    return (good.join(preferred.select("symbol", "instrument_id"), "symbol", "left")
            .select(*ARRIVAL, "symbol", "instrument_id",
                    canonical_event_type(F.col("event_type")).alias("event_type"),
                    F.lit(DISCLOSURE_SOURCE).alias("source"),
                    "announce_date", "ex_date", "effective_date",
                    F.col("ratio_value").cast("decimal(20,10)").alias("ratio_value"),
                    F.col("cash_value").cast("decimal(20,4)").alias("cash_value"), "raw_payload"))


def sync_corporate_action_events(stored_events: DataFrame, mapped: DataFrame, run_ts) -> DataFrame:
    """Upsert mapped disclosures into the stored events on the null-safe six-column key.

    The last record of a key in processing order wins and replaces ratio, cash
    and payload of every stored row of that key; a key not stored is added once.
    Output: the stored columns (event columns and ``created_at``) and ``change``.
    """
    incoming = last_per_key(mapped.where(F.col("instrument_id").isNotNull())
                            .select(*EVENT_KEY, *EVENT_UPDATES, *ARRIVAL), EVENT_KEY, ARRIVAL).drop(*ARRIVAL)
    return keyed_merge(stored_events, incoming, EVENT_KEY, EVENT_UPDATES,
                       insert_defaults={"created_at": F.lit(run_ts).cast("timestamp")})


def action_sync_summary(records: DataFrame, mapped: DataFrame, stored_events: DataFrame,
                        days: DataFrame) -> DataFrame:
    """Per requested day: status and counts of records, mapped, inserted, updated and skipped.

    A key counts as inserted on the day of its first mapped record when it is not
    stored; later records of it are updates. Found with one aggregate per key
    (its first arrival), so no window spans a hot key.
    """
    d = days.select(F.col("trade_date").alias("requested_date"))
    failed = failed_days(records).withColumn("_failed", F.lit(True))
    per_day = (mapped.groupBy("requested_date")
               .agg(F.count(F.lit(1)).alias("records"),
                    F.count("instrument_id").alias("mapped"),
                    F.count_distinct(F.when(F.col("instrument_id").isNull(), F.col("symbol")))
                    .alias("distinct_unmapped")))
    stored_keys = stored_events.select(*EVENT_KEY).distinct().withColumn("_stored", F.lit(True))
    firsts = (mapped.where(F.col("instrument_id").isNotNull())
              .groupBy(*EVENT_KEY).agg(F.min(F.struct(*ARRIVAL)).alias("_first")))
    firsts = _left_null_safe(firsts, stored_keys, EVENT_KEY)
    inserted = (firsts.where(F.col("_stored").isNull())
                .groupBy(F.col("_first.requested_date").alias("requested_date"))
                .agg(F.count(F.lit(1)).alias("inserted")))
    out = d.join(failed, "requested_date", "left").join(per_day, "requested_date", "left") \
        .join(inserted, "requested_date", "left")
    zero = F.lit(0).cast("long")
    is_failed = F.col("_failed").isNotNull()

    def n(c):
        return F.when(is_failed, zero).otherwise(F.coalesce(F.col(c), zero)).cast("long")

    status = (F.when(is_failed, F.lit("FAILED"))
              .when(n("records") == 0, F.lit("WARNING"))
              .otherwise(F.lit("SUCCESS")))
    return out.select("requested_date", status.alias("status"), n("records").alias("records"),
                      n("mapped").alias("mapped"), n("inserted").alias("inserted"),
                      (n("mapped") - n("inserted")).alias("updated"),
                      (n("records") - n("mapped")).alias("skipped"),
                      n("distinct_unmapped").alias("distinct_unmapped"))


def _left_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    lk, rk = left.alias("_l"), right.alias("_rk")
    cond = None
    for k in keys:
        c = F.col(f"_l.{k}").eqNullSafe(F.col(f"_rk.{k}"))
        cond = c if cond is None else cond & c
    return lk.join(rk, cond, "left").select("_l.*", F.col("_rk._stored").alias("_stored"))


def action_type_counts(mapped: DataFrame) -> DataFrame:
    """Mapped records per requested day and canonical type, with the type's price effect."""
    return (mapped.where(F.col("instrument_id").isNotNull())
            .groupBy("requested_date", "event_type")
            .agg(F.count(F.lit(1)).alias("records"))
            .select("requested_date", "event_type", "records",
                    affects_price(F.col("event_type")).alias("price_affecting")))


def catchup_cut(summary: DataFrame) -> DataFrame:
    """Days processed by a catch-up: ascending, up to and including the first FAILED day.

    ``overall`` is FAILED if a processed day failed, else WARNING if any day
    warned, else SUCCESS. The cut is one aggregate over the day rows.
    """
    first_failure = summary.where(F.col("status") == "FAILED").agg(F.min("requested_date").alias("_cut"))
    kept = summary.crossJoin(first_failure).where(F.col("_cut").isNull() | (F.col("requested_date") <= F.col("_cut")))
    overall = kept.agg(
        F.when(F.max((F.col("status") == "FAILED").cast("int")) == 1, F.lit("FAILED"))
        .when(F.max((F.col("status") == "WARNING").cast("int")) == 1, F.lit("WARNING"))
        .otherwise(F.lit("SUCCESS")).alias("overall"))
    return kept.drop("_cut").crossJoin(overall)


def consolidate_corporate_actions(disclosures: DataFrame, preferred: DataFrame) -> DataFrame:
    """One current event per corporate action, however often it was sent again or corrected.

    Disclosures of one instrument, type and announcement are one action; without an announcement the other dates must
    agree too. The version that was new last counts, so an old one sent again undoes no correction. corrected_on is the
    day on which the current version first came, if there was another.
    """
    typed = disclosures.where("error_count = 0").join(preferred.select("symbol", "instrument_id"), "symbol").select(
        *ARRIVAL, "instrument_id", factor_event_type(F.col("event_type")).alias("event_type"), "announce_date", "ex_date",
        "effective_date", F.col("ratio_value").cast("decimal(20,10)").alias("ratio_value"),
        F.col("cash_value").cast("decimal(20,4)").alias("cash_value")).where(F.col("event_type") != UNKNOWN_TYPE)
    version = ["ex_date", "effective_date", "ratio_value", "cash_value"]
    versions = typed.groupBy("instrument_id", "event_type", "announce_date", *version).agg(
        F.min(F.struct(*ARRIVAL)).alias("_first"), F.count(F.lit(1)).alias("_rows"))
    undated = [F.when(F.col("announce_date").isNull(), F.col(name)).alias(f"_{name}") for name in ("ex_date", "effective_date")]
    actions = versions.groupBy("instrument_id", "event_type", "announce_date", *undated).agg(
        F.max_by(F.struct(*version), "_first").alias("_current"), F.max("_first").alias("_last"),
        F.count(F.lit(1)).alias("versions"), F.sum("_rows").alias("deliveries"))
    return actions.select("instrument_id", "event_type", "announce_date", "_current.*", "versions", "deliveries",
                          F.when(F.col("versions") > 1, F.col("_last.requested_date")).alias("corrected_on"))
