"""Instrument reference data: filters, the master sync and its derived rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eodlake.operators.merge import keyed_merge, last_per_key, number_rows
from eodlake.operators.normalize import normalize_instrument_records
from eodlake.sources.feeds import unwrap_feed

INSTRUMENT_KEY = ["symbol", "market_code", "asset_type"]
MASTER_UPDATES = ["name_kr", "listing_status", "is_tradable", "listing_date", "delisting_date"]
MASTER_COLUMNS = ["instrument_id", "symbol", "name_kr", "market_code", "asset_type", "listing_status",
                  "is_tradable", "base_currency", "listing_date", "delisting_date"]
LISTING_NOTE = "synced_from_krx_provider"
DEFAULT_CURRENCY = "KRW"


def active_tradable_instruments(master: DataFrame) -> DataFrame:
    """Instruments tradable and exactly 'ACTIVE' in the stored master (no as-of date)."""
    return master.where(F.col("is_tradable") & (F.col("listing_status") == F.lit("ACTIVE")))


def preferred_instrument_by_symbol(master: DataFrame) -> DataFrame:
    """One instrument per symbol: ACTIVE first, then tradable, then COMMON, then lowest id."""
    rank = F.struct(
        (F.col("listing_status") != F.lit("ACTIVE")).alias("a"),
        (~F.coalesce(F.col("is_tradable"), F.lit(False))).alias("t"),
        (F.col("asset_type") != F.lit("COMMON")).alias("c"),
        F.col("instrument_id").alias("i"))
    chosen = F.min_by(F.struct("instrument_id", "market_code", "asset_type", "listing_status"), rank)
    return (master.groupBy("symbol")
            .agg(chosen.alias("_c"), F.count(F.lit(1)).alias("candidates"))
            .select("symbol", "_c.instrument_id", "_c.market_code", "_c.asset_type", "_c.listing_status",
                    "candidates"))


def instrument_records(instrument_feed: DataFrame) -> DataFrame:
    """Every instrument-feed response unwrapped and typed.

    Failed responses keep one row with ``ok`` false and a NULL record, so that
    callers can fail the snapshot they belong to.
    """
    unwrapped = unwrap_feed(instrument_feed)
    typed = normalize_instrument_records(unwrapped.where("ok"))
    failed = (unwrapped.where(~F.col("ok"))
              .select("response_id", "requested_date", F.col("position"), F.lit(False).alias("ok")))
    return typed.withColumn("ok", F.lit(True)).unionByName(failed, allowMissingColumns=True)


def snapshot_dates(responses: DataFrame, records: DataFrame, target_dates: DataFrame) -> DataFrame:
    """For each target date, the latest requested date on or before it, and whether that snapshot failed.

    A snapshot is every response of one requested date; it fails when a response
    is unusable or a record has errors. Output: target_date, snapshot_date,
    failed, records. Target dates with no snapshot are dropped. Both sides are
    one row per date, so the inequality join stays small.
    """
    stats = (records.groupBy("requested_date")
             .agg(F.max(F.when(~F.col("ok") | (F.coalesce(F.col("error_count"), F.lit(0)) > 0), 1)
                        .otherwise(0)).alias("_bad"),
                  F.count_if(F.col("ok")).alias("records")))
    per_request = (responses.select("requested_date").distinct().join(stats, "requested_date", "left")
                   .select("requested_date", F.coalesce("_bad", F.lit(0)).alias("_bad"),
                           F.coalesce("records", F.lit(0)).cast("long").alias("records")))
    pairs = (target_dates.join(per_request, per_request["requested_date"] <= target_dates["target_date"])
             .groupBy("target_date").agg(F.max("requested_date").alias("snapshot_date")))
    return (pairs.join(per_request.withColumnRenamed("requested_date", "snapshot_date"), "snapshot_date")
            .select("target_date", "snapshot_date", (F.col("_bad") == 1).alias("failed"), "records"))


def incoming_instruments(records: DataFrame, snapshots: DataFrame) -> DataFrame:
    """One record per (target_date, key): the last of the date's snapshot by (response_id, position)."""
    rows = (records.where("ok")
            .join(snapshots.where(~F.col("failed")).select("target_date", "snapshot_date"),
                  F.col("requested_date") == F.col("snapshot_date"))
            .drop("snapshot_date", "ok", "error_count"))
    return last_per_key(rows, ["target_date", *INSTRUMENT_KEY], ["response_id", "position"])


def sync_instrument_master(master: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert one date's incoming records (one per key) into the stored master.

    Matched keys take the incoming name, status, tradable flag and listing dates,
    NULLs included. New keys get currency KRW and ids after the stored maximum,
    numbered in key order. Output: the master columns plus ``change``.
    """
    stored = master.select(*MASTER_COLUMNS)
    top = stored.agg(F.coalesce(F.max("instrument_id"), F.lit(0)).alias("m")).first()["m"]
    new_keys = incoming.join(stored.select(*INSTRUMENT_KEY), INSTRUMENT_KEY, "left_anti").select(*INSTRUMENT_KEY)
    numbered = number_rows(new_keys, INSTRUMENT_KEY, start=int(top), name="_new_id")
    incoming_ids = (incoming.select(*INSTRUMENT_KEY, *MASTER_UPDATES)
                    .join(numbered, INSTRUMENT_KEY, "left"))
    merged = keyed_merge(stored, incoming_ids.withColumnRenamed("_new_id", "instrument_id"),
                         INSTRUMENT_KEY, MASTER_UPDATES,
                         insert_defaults={"base_currency": F.lit(DEFAULT_CURRENCY)})
    return merged.select(*MASTER_COLUMNS, "change")


def with_instrument_ids(incoming: DataFrame, merged: DataFrame) -> DataFrame:
    return incoming.join(merged.select(*INSTRUMENT_KEY, "instrument_id"), INSTRUMENT_KEY)


def instrument_listing_history(incoming_with_ids: DataFrame, target_date_col: str = "target_date") -> DataFrame:
    """Listing history keyed by (instrument_id, effective_from = listing date, else the sync date)."""
    rows = incoming_with_ids.select(
        "instrument_id", "market_code", "listing_status",
        F.coalesce(F.col("listing_date"), F.col(target_date_col)).alias("effective_from"),
        F.col("delisting_date").alias("effective_to"),
        F.lit(LISTING_NOTE).alias("note"), "response_id", "position")
    return (last_per_key(rows, ["instrument_id", "effective_from"], ["response_id", "position"])
            .select("instrument_id", "market_code", "listing_status", "effective_from", "effective_to", "note"))


def etf_metadata_rows(incoming_with_ids: DataFrame) -> DataFrame:
    """ETF attributes of records flagged ``is_etf``; leverage defaults to NORMAL."""
    rows = incoming_with_ids.where(F.col("is_etf")).select(
        "instrument_id", "underlying_index", F.col("etf_category").alias("category"),
        F.coalesce(F.col("leverage_type"), F.lit("NORMAL")).alias("leverage_type"),
        "management_company", F.col("expense_ratio").cast("decimal(10,4)").alias("expense_ratio"),
        "response_id", "position")
    return (last_per_key(rows, ["instrument_id"], ["response_id", "position"])
            .select("instrument_id", "underlying_index", "category", "leverage_type", "management_company",
                    "expense_ratio"))


def instrument_sync_summary(master: DataFrame, responses: DataFrame, records: DataFrame,
                            target_dates: DataFrame) -> DataFrame:
    """Per target date: snapshot size, incoming keys, ETFs and merge outcomes against the given master.

    Set-based over all dates at once: each date's incoming keys are joined to the
    stored keys, so inserted = keys not stored, updated = keys stored, and
    untouched = stored keys the snapshot lacks.
    """
    snaps = snapshot_dates(responses, records, target_dates)
    incoming = incoming_instruments(records, snaps)
    stored_keys = master.select(*INSTRUMENT_KEY).distinct().withColumn("_stored", F.lit(True))
    stored_count = master.select(*INSTRUMENT_KEY).distinct().agg(F.count(F.lit(1)).alias("_n_stored"))
    per_date = (incoming.join(stored_keys, INSTRUMENT_KEY, "left")
                .groupBy("target_date")
                .agg(F.count(F.lit(1)).alias("instruments"),
                     F.count_if(F.col("is_etf")).alias("etfs"),
                     F.count_if(F.col("_stored").isNull()).alias("inserted"),
                     F.count_if(F.col("_stored").isNotNull()).alias("updated")))
    out = (target_dates.join(snaps, "target_date", "left").join(per_date, "target_date", "left")
           .crossJoin(stored_count))
    failed = F.coalesce(F.col("failed"), F.lit(True))
    zero = F.lit(0).cast("long")

    def count(c):
        return F.when(failed, zero).otherwise(F.coalesce(c, zero)).cast("long")

    return out.select(
        "target_date", failed.alias("failed"),
        count(F.col("records")).alias("records"), count(F.col("instruments")).alias("instruments"),
        count(F.col("etfs")).alias("etfs"), count(F.col("inserted")).alias("inserted"),
        count(F.col("updated")).alias("updated"),
        count(F.col("_n_stored") - F.coalesce(F.col("updated"), zero)).alias("untouched"))


def point_in_time_instruments(master: DataFrame, records: DataFrame, start, end) -> DataFrame:
    """Listing state of each key on each day from start to end.

    A day takes the last feed record of the key requested on or before it, else
    the stored master row. Each state is expanded only over the days it holds
    (``sequence`` between consecutive snapshot dates), so the work is linear in
    the output and needs no range join.
    """
    good = records.where(F.col("ok") & (F.col("error_count") == 0))
    per_day = last_per_key(
        good.select(*INSTRUMENT_KEY, "requested_date", "response_id", "position", "listing_status",
                    "is_tradable"),
        [*INSTRUMENT_KEY, "requested_date"], ["response_id", "position"])
    w = Window.partitionBy(*INSTRUMENT_KEY).orderBy("requested_date")
    start_d, end_d = F.lit(start).cast("date"), F.lit(end).cast("date")
    feed_spans = (per_day
                  .withColumn("_to", F.date_sub(F.lead("requested_date").over(w), 1))
                  .withColumn("_from", F.greatest(F.col("requested_date"), start_d))
                  .withColumn("_to", F.least(F.coalesce(F.col("_to"), end_d), end_d))
                  .where(F.col("_from") <= F.col("_to"))
                  .select(*INSTRUMENT_KEY, "listing_status", "is_tradable", F.lit("feed").alias("source"),
                          "_from", "_to"))
    first_seen = good.groupBy(*INSTRUMENT_KEY).agg(F.min("requested_date").alias("_first"))
    master_spans = (master.join(first_seen, INSTRUMENT_KEY, "left")
                    .select(*INSTRUMENT_KEY, "listing_status", "is_tradable", F.lit("master").alias("source"),
                            start_d.alias("_from"),
                            F.least(F.coalesce(F.date_sub(F.col("_first"), 1), end_d), end_d).alias("_to"))
                    .where(F.col("_from") <= F.col("_to")))
    ids = master.select(*INSTRUMENT_KEY, "instrument_id")
    spans = feed_spans.unionByName(master_spans)
    return (spans.select("*", F.explode(F.sequence("_from", "_to", F.expr("INTERVAL 1 DAY"))).alias("as_of"))
            .join(ids, INSTRUMENT_KEY, "left")
            .select("as_of", *INSTRUMENT_KEY, "instrument_id", "listing_status", "is_tradable", "source"))


def instrument_state_history(records: DataFrame) -> DataFrame:
    """Date ranges in which the name, listing status and tradability of each key stayed the same.

    A range starts with the first snapshot of a state and ends on the day before the next state's; the last one has
    no end. Snapshots without the key change nothing, and of several records on a date the last counts.
    """
    state = F.struct("name_kr", "listing_status", "is_tradable")
    good = records.where(F.col("error_count") == 0).select(
        *INSTRUMENT_KEY, "requested_date", "response_id", "position", state.alias("_state"))
    per_day = last_per_key(good, [*INSTRUMENT_KEY, "requested_date"], ["response_id", "position"])
    w = Window.partitionBy(*INSTRUMENT_KEY).orderBy("requested_date")
    starts = F.lag("_state").over(w).isNull() | (F.lag("_state").over(w) != F.col("_state"))
    runs = per_day.withColumn("_starts", F.coalesce(starts, F.lit(True)).cast("int")).withColumn("_run", F.sum("_starts").over(w))
    spans = runs.groupBy(*INSTRUMENT_KEY, "_run").agg(
        F.min("requested_date").alias("valid_from"), F.first("_state").alias("_state"), F.count(F.lit(1)).alias("snapshots"))
    following = F.lead("valid_from").over(Window.partitionBy(*INSTRUMENT_KEY).orderBy("valid_from"))
    return spans.select(*INSTRUMENT_KEY, "valid_from", F.date_sub(following, 1).alias("valid_to"), "_state.*", "snapshots")
