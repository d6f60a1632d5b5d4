"""Ready-to-run jobs: each takes a session and the folder of landed tables.

Every job reads the landed feeds and stored tables from ``folder``, runs with
its documented default parameters, and returns a DataFrame. Jobs that publish
tables do so into a fresh store under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eodlake.functions.dates import as_date, date_frame, explicit_dates
from eodlake.operators import actions as A
from eodlake.operators import adjust, backtest, calendar, coverage, features, forecast, instruments, ledger, normalize, peers, prices, quality, returns, studies
from eodlake.plans.pipeline import Pipeline
from eodlake.sources import feeds
from eodlake.sources.store import Store
from eodlake.sources.tables import Tables, stream_table

SPAN_START = dt.date(2025, 1, 2)
SPAN_END = dt.date(2026, 12, 31)
DEFAULT_SCAN_DATE = dt.date(2025, 6, 2)
DEFAULT_HISTORY_DATE = dt.date(2026, 6, 30)
DEFAULT_EVENTS_DATE = dt.date(2026, 6, 30)
DEFAULT_FACTOR_DATE = dt.date(2026, 12, 31)


# -- feeds ------------------------------------------------------------------------------------------

def unwrap_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return feeds.unwrap_feed_rows(t.instrument_feed, t.calendar_feed)


def unwrap_status_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    out = feeds.unwrap_status_feed(Tables(spark, folder).action_feed)
    return out.select("response_id", "requested_date", "position", "ok", "error", "record")


def normalize_price_feed(spark: SparkSession, folder: str, store: Store | None = None) -> DataFrame:
    """Typed bars of the price feed; rows with errors are also set aside in the store."""
    p = Pipeline(spark, folder, store=store, publish=set())
    typed = p.normalized_prices()
    p.store.replace("price_rows_with_errors", typed.where("error_count > 0"))
    return typed


def normalize_index_feed(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.normalize_index_feed(Tables(spark, folder).index_feed)


def normalize_instrument_feed(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.normalize_instrument_feed(Tables(spark, folder).instrument_feed)


def normalize_calendar_feed(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.normalize_calendar_feed(Tables(spark, folder).calendar_feed).drop("requested_date")


def normalize_action_feed(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.normalize_action_feed(Tables(spark, folder).action_feed)


def classify_event_types(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return A.classify_event_types(t.action_events, normalize.normalize_action_feed(t.action_feed))


# -- price deliveries ---------------------------------------------------------------------------------

def _typed_prices(spark: SparkSession, folder: str) -> tuple[Pipeline, DataFrame]:
    """The price feed parsed once and stored, so filters on its flags never re-run the parse."""
    p = Pipeline(spark, folder, publish=set())
    return p, p.normalized_prices()


def latest_price_bar(spark: SparkSession, folder: str) -> DataFrame:
    return prices.latest_price_bar(normalize.normalize_price_feed(Tables(spark, folder).price_feed))


def current_daily_bars(spark: SparkSession, folder: str, start=None, end=None, store: Store | None = None) -> DataFrame:
    """The current bars after loading requested dates; given a store, they join what it holds already."""
    return Pipeline(spark, folder, store=store, publish=set()).current_daily_bars(start, end)


def late_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    return prices.late_delivery_report(_typed_prices(spark, folder)[1])


def unmapped_price_symbols(spark: SparkSession, folder: str) -> DataFrame:
    p, typed = _typed_prices(spark, folder)
    return prices.unmapped_price_symbols(typed, p.active())


def price_ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    p, typed = _typed_prices(spark, folder)
    return prices.price_ingest_summary(typed, p.active())


def index_ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    return prices.index_ingest_summary(Pipeline(spark, folder, publish=set()).normalized_index())


def recover_unmapped_prices(spark: SparkSession, folder: str) -> DataFrame:
    p, typed = _typed_prices(spark, folder)
    return prices.recover_unmapped_prices(typed, p.active())


def price_gap_ranges(spark: SparkSession, folder: str) -> DataFrame:
    p, typed = _typed_prices(spark, folder)
    bars = p.store.replace("bar_days", coverage.bar_days(typed, p.active()))
    last_bar = bars.agg(F.max("trade_date")).first()[0]
    sessions = p.store.replace("sessions", coverage.numbered_sessions(p.calendar_records(), last_bar))
    return coverage.price_gap_ranges(bars, p.active(), sessions)


# -- instruments --------------------------------------------------------------------------------------

def active_tradable_instruments(spark: SparkSession, folder: str) -> DataFrame:
    out = instruments.active_tradable_instruments(Tables(spark, folder).instrument_master)
    return out.select("instrument_id", "symbol", "market_code", "asset_type", "name_kr")


def preferred_instrument_by_symbol(spark: SparkSession, folder: str) -> DataFrame:
    return instruments.preferred_instrument_by_symbol(Tables(spark, folder).instrument_master)


def point_in_time_instruments(spark: SparkSession, folder: str, start=SPAN_START, end=SPAN_END) -> DataFrame:
    t = Tables(spark, folder)
    return instruments.point_in_time_instruments(t.instrument_master, instruments.instrument_records(t.instrument_feed),
                                                 start, end)


def sync_instrument_master(spark: SparkSession, folder: str, target_date=SPAN_END) -> DataFrame:
    return Pipeline(spark, folder, publish=set()).sync_instrument_master(target_date).select(*instruments.MASTER_COLUMNS, "change")


def instrument_listing_history(spark: SparkSession, folder: str, target_date=SPAN_END) -> DataFrame:
    _, incoming, _ = Pipeline(spark, folder, publish=set()).instrument_sync(target_date)
    return instruments.instrument_listing_history(incoming)


def etf_metadata_rows(spark: SparkSession, folder: str, target_date=SPAN_END) -> DataFrame:
    _, incoming, _ = Pipeline(spark, folder, publish=set()).instrument_sync(target_date)
    return instruments.etf_metadata_rows(incoming)


def instrument_sync_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    dates = t.instrument_feed.select(F.col("requested_date").alias("target_date")).distinct()
    return instruments.instrument_sync_summary(t.instrument_master, t.instrument_feed,
                                               instruments.instrument_records(t.instrument_feed), dates)


def instrument_state_history(spark: SparkSession, folder: str) -> DataFrame:
    return instruments.instrument_state_history(normalize.normalize_instrument_feed(Tables(spark, folder).instrument_feed))


# -- calendar -----------------------------------------------------------------------------------------

def open_sessions_in_range(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    return calendar.open_sessions_in_range(Tables(spark, folder).market_days, start, end)


def sync_market_calendar(spark: SparkSession, folder: str, start=SPAN_START, end=SPAN_END) -> DataFrame:
    return Pipeline(spark, folder, publish=set()).sync_market_calendar(start, end)


# -- corporate actions ------------------------------------------------------------------------------

def events_as_of(spark: SparkSession, folder: str, as_of=DEFAULT_EVENTS_DATE) -> DataFrame:
    return A.events_as_of(Tables(spark, folder).action_events, as_of)


def cumulative_factor_as_of(spark: SparkSession, folder: str, as_of=DEFAULT_FACTOR_DATE) -> DataFrame:
    return A.cumulative_factor_as_of(Tables(spark, folder).action_events, as_of)


def sync_corporate_action_events(spark: SparkSession, folder: str) -> DataFrame:
    return Pipeline(spark, folder, publish=set()).sync_corporate_action_events().select(*A.EVENT_COLUMNS, "change")


def action_sync_summary(spark: SparkSession, folder: str) -> DataFrame:
    return Pipeline(spark, folder, publish=set()).action_sync_summary()


def action_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    return A.action_type_counts(Pipeline(spark, folder, publish=set()).mapped_disclosures())


def corporate_action_catchup(spark: SparkSession, folder: str, start=None, end=None, store: Store | None = None) -> DataFrame:
    """Sync day by day up to the first failed one; given the store of an earlier run, from its first unfinished day."""
    return Pipeline(spark, folder, store=store, publish=set()).corporate_action_catchup(start, end)


def consolidate_corporate_actions(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return A.consolidate_corporate_actions(normalize.normalize_action_feed(t.action_feed),
                                           instruments.preferred_instrument_by_symbol(t.instrument_master))


# -- stored bars ------------------------------------------------------------------------------------

RAW_COLUMNS = ["response_id", "seq", "requested_date", "trade_date", "instrument_id", "market_code", "open", "high",
               "low", "close", "volume", "turnover", "market_cap", "shares_outstanding", "data_source",
               "ingested_at"]


def ingest_daily_price_raw(spark: SparkSession, folder: str) -> DataFrame:
    return Pipeline(spark, folder, publish={"daily_price_raw"}).ingest_daily_price_raw().select(*RAW_COLUMNS)


def ingest_index_daily(spark: SparkSession, folder: str) -> DataFrame:
    return Pipeline(spark, folder, publish={"index_daily"}).ingest_index_daily().select(
        "response_id", "requested_date", "trade_date", "index_code", "index_name", "index_family", "open", "high",
        "low", "close", "volume", "turnover", "data_source", "ingested_at")


def write_price_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Write March 2025, rewrite 17-21 March, and read the store back."""
    p = Pipeline(spark, folder, publish={"daily_price_raw"})
    p.ingest_daily_price_raw(dt.date(2025, 3, 3), dt.date(2025, 3, 31))
    p.ingest_daily_price_raw(dt.date(2025, 3, 17), dt.date(2025, 3, 21))
    return p.raw_bars().select("market_part", "year", "month", "trade_date", "instrument_id", "market_code", "open",
                               "high", "low", "close", "volume", "turnover", "data_source")


def _ingested(spark: SparkSession, folder: str, publish: set[str] = frozenset()) -> Pipeline:
    p = Pipeline(spark, folder, publish=set(publish))
    p.ingest_daily_price_raw()
    return p


def date_partition_scan(spark: SparkSession, folder: str, trade_date=DEFAULT_SCAN_DATE) -> DataFrame:
    p = _ingested(spark, folder, {"daily_price_raw"})
    return (p.daily_bars().where(F.col("trade_date") == F.lit(trade_date))
            .select("trade_date", "instrument_id", "market_code", "open", "high", "low", "close", "volume",
                    "turnover"))


def seven_month_history_scan(spark: SparkSession, folder: str, target_date=DEFAULT_HISTORY_DATE) -> DataFrame:
    p = _ingested(spark, folder)
    d = F.lit(target_date)
    window = F.col("trade_date").between(F.trunc(F.add_months(d, -6), "month"), F.last_day(d))
    cols = ["trade_date", "instrument_id", "market_code", "open", "high", "low", "close", "volume", "turnover",
            "market_cap", "shares_outstanding", "data_source"]
    return p.daily_bars().where(window).select(*cols).dropDuplicates()


def _checks_input(spark, folder):
    p = _ingested(spark, folder)
    return p, p.raw_bars(), p.weekdays()


def check_duplicate_bar_keys(spark: SparkSession, folder: str) -> DataFrame:
    _, bars, dates = _checks_input(spark, folder)
    return quality.check_duplicate_bar_keys(bars, dates)


def check_negative_values(spark: SparkSession, folder: str) -> DataFrame:
    _, bars, dates = _checks_input(spark, folder)
    return quality.check_negative_values(bars, dates)


def check_ohlc_relationship(spark: SparkSession, folder: str) -> DataFrame:
    _, bars, dates = _checks_input(spark, folder)
    return quality.check_ohlc_relationship(bars, dates)


def check_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    p, bars, dates = _checks_input(spark, folder)
    return quality.check_row_counts(bars, p.ingest_index_daily(), dates)


def check_price_coverage(spark: SparkSession, folder: str) -> DataFrame:
    p, bars, dates = _checks_input(spark, folder)
    return quality.check_price_coverage(bars, p.active(), dates)


def validate_daily_market_data(spark: SparkSession, folder: str) -> DataFrame:
    p = _ingested(spark, folder)
    p.ingest_index_daily()
    return p.validate_daily_market_data(p.weekdays())


def validation_results_by_domain(spark: SparkSession, folder: str, dates=None, data_domain: str = "DAILY_PRICE",
                                 store: Store | None = None) -> DataFrame:
    """Stored verdicts of each date: run 1 as of the day itself, run 2 with all later deliveries."""
    p = Pipeline(spark, folder, store=store, publish=set())
    p.ingest_daily_price_raw()
    p.ingest_index_daily()
    p.validate_daily_market_data(p.weekdays(), run_id=1, on_time=True)
    p.validate_daily_market_data(p.weekdays(), run_id=2)
    return p.validation_results(None if dates is None else explicit_dates(spark, dates), data_domain)


# -- adjustment, universe ------------------------------------------------------------------------------

def _with_factors(spark, folder, publish: set[str] = frozenset()) -> Pipeline:
    p = _ingested(spark, folder, publish)
    p.build_price_adjustment_factor(p.weekdays())
    return p


def build_price_adjustment_factor(spark: SparkSession, folder: str) -> DataFrame:
    p = _ingested(spark, folder)
    return p.build_price_adjustment_factor(p.weekdays())


def build_daily_price_adjusted(spark: SparkSession, folder: str) -> DataFrame:
    p = _with_factors(spark, folder, {"daily_price_adjusted"})
    return p.build_daily_price_adjusted(p.weekdays()).select(
        "trade_date", "instrument_id", "asset_type", "adj_open", "adj_high", "adj_low", "adj_close",
        "adjustment_factor", "adjustment_version", "source_price_type", "built_at")


SYNCED_VERSION = "v2_synced_events"


def latest_factor_by_version(spark: SparkSession, folder: str, dates=None,
                             versions=(adjust.DEFAULT_FACTOR_VERSION, SYNCED_VERSION), store: Store | None = None) -> DataFrame:
    """Stored factors as doubles: one version from the stored events, one from those that a full sync leaves."""
    p = Pipeline(spark, folder, store=store, publish={"price_adjustment_factor"})
    p.ingest_daily_price_raw()
    p.build_price_adjustment_factor(p.weekdays())
    p.sync_corporate_action_events()
    p.build_price_adjustment_factor(p.weekdays(), SYNCED_VERSION)
    found = p.factors(list(versions), None if dates is None else explicit_dates(spark, dates))
    return found.select("trade_date", "instrument_id", "factor_version", F.col("cumulative_factor").cast("double").alias("factor"))


UNIVERSE_COLUMNS = ["snapshot_date", "universe_name", "instrument_id", "symbol", "name_kr", "market_code", "asset_type",
                    "included_flag", "exclusion_reason"]


def _with_universe(spark, folder, publish: set[str] = frozenset()) -> Pipeline:
    p = _with_factors(spark, folder, publish)
    p.build_daily_price_adjusted(p.weekdays())
    return p


def build_universe_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    p = _with_factors(spark, folder, {"universe_snapshot"})
    p.build_daily_price_adjusted(p.weekdays())
    return p.build_universe_snapshot(p.weekdays()).select(*UNIVERSE_COLUMNS)


def snapshot_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write two universe dates, rewrite the second with a higher price floor, read both back."""
    first, second = dt.date(2025, 6, 2), dt.date(2025, 6, 3)
    p = _with_factors(spark, folder, {"universe_snapshot"})
    both = date_frame(spark, first, second)
    p.build_daily_price_adjusted(both)
    p.build_universe_snapshot(both, min_price=1000)
    p.build_universe_snapshot(date_frame(spark, second, second), min_price=5000)
    return p.universe("core_equity_etf", both).select("snapshot_date", "universe_name", "instrument_id",
                                                       "included_flag", "exclusion_reason")


# -- features -------------------------------------------------------------------------------------------

def adjusted_close_series(spark: SparkSession, folder: str) -> DataFrame:
    return Pipeline(spark, folder, publish=set()).adjusted_close_series()


def _panel(spark, folder) -> DataFrame:
    p = Pipeline(spark, folder, publish=set())
    series = p.store.replace("adjusted_close_series", p.adjusted_close_series())
    return features.feature_panel(series, features.benchmark_return_20d(
        prices.ingest_index_daily(p.normalized_index(), p.run_ts)))


def price_returns(spark: SparkSession, folder: str) -> DataFrame:
    return _panel(spark, folder).select("instrument_id", "trade_date", "ret_5d", "ret_20d", "ret_60d")


def price_volatility_20d(spark: SparkSession, folder: str) -> DataFrame:
    return _panel(spark, folder).select("instrument_id", "trade_date", "vol_20d")


def traded_value_adv_20d(spark: SparkSession, folder: str) -> DataFrame:
    return _panel(spark, folder).select("instrument_id", "trade_date", "adv_20d")


def breakout_20d(spark: SparkSession, folder: str) -> DataFrame:
    return _panel(spark, folder).select("instrument_id", "trade_date", "breakout_20d")


def relative_strength_20d(spark: SparkSession, folder: str) -> DataFrame:
    return _panel(spark, folder).select("instrument_id", "trade_date", "relative_strength")


def feature_panel(spark: SparkSession, folder: str) -> DataFrame:
    return _panel(spark, folder)


def benchmark_return_20d(spark: SparkSession, folder: str, family: str = "KOSPI") -> DataFrame:
    p = Pipeline(spark, folder, publish=set())
    return features.benchmark_return_20d(prices.ingest_index_daily(p.normalized_index(), p.run_ts), family).drop(
        "bench_base_date")


def _with_features(spark: SparkSession, folder: str, publish: set[str] = frozenset()) -> tuple[Pipeline, DataFrame]:
    p = _with_universe(spark, folder, publish)
    p.ingest_index_daily()
    dates = p.weekdays()
    p.build_universe_snapshot(dates)
    return p, p.build_feature_snapshot(dates)


def build_feature_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return _with_features(spark, folder, {"feature_snapshot"})[1].select(
        "snapshot_date", "feature_set_name", "instrument_id", "ret_5d", "ret_20d", "ret_60d", "vol_20d", "adv_20d",
        "breakout_20d", "relative_strength_vs_benchmark")


# -- research ---------------------------------------------------------------------------------------------

def total_return_series(spark: SparkSession, folder: str) -> DataFrame:
    p = Pipeline(spark, folder, publish=set())
    series = p.store.replace("adjusted_close_series", p.adjusted_close_series())
    return returns.total_return_series(series, p.stored("action_events"))


def corporate_action_price_check(spark: SparkSession, folder: str) -> DataFrame:
    p = Pipeline(spark, folder, publish=set())
    events = p.stored("action_events")
    closes = p.store.replace("closes", features.close_series(p.latest_bars(), p.active(), events))
    return returns.corporate_action_price_check(closes, events)


def restated_returns(spark: SparkSession, folder: str) -> DataFrame:
    p, typed = _typed_prices(spark, folder)
    versions = p.store.replace("bar_versions", returns.bar_versions(typed, p.active(), p.stored("action_events")))
    return returns.restated_returns(versions)


def momentum_quintile_backtest(spark: SparkSession, folder: str) -> DataFrame:
    p = _with_universe(spark, folder)
    universe = p.build_universe_snapshot(p.weekdays())
    series = p.store.replace("adjusted_close_series", p.adjusted_close_series())
    ret = series.select("instrument_id", "trade_date", features.return_n(60).alias("ret_60d"))
    return backtest.momentum_quintile_backtest(universe, series, ret)


def _series_and_index(spark: SparkSession, folder: str) -> tuple[Pipeline, DataFrame, DataFrame]:
    p = Pipeline(spark, folder, publish=set())
    series = p.store.replace("adjusted_close_series", p.adjusted_close_series())
    return p, series, prices.ingest_index_daily(p.normalized_index(), p.run_ts)


def corporate_action_event_study(spark: SparkSession, folder: str) -> DataFrame:
    p, series, index_rows = _series_and_index(spark, folder)
    return studies.corporate_action_event_study(series, p.stored("action_events"), features.benchmark_return_20d(index_rows))


def etf_tracking_error(spark: SparkSession, folder: str) -> DataFrame:
    """ETFs as the latest instrument snapshot describes them, against the indexes that they name."""
    p, series, index_rows = _series_and_index(spark, folder)
    latest = p.feed("instrument_feed").agg(F.max("requested_date")).first()[0]
    _, incoming, _ = p.instrument_sync(latest or SPAN_END)
    return studies.etf_tracking_error(series, instruments.etf_metadata_rows(incoming), index_rows)


def correlated_peers(spark: SparkSession, folder: str) -> DataFrame:
    p = Pipeline(spark, folder, publish=set())
    return peers.correlated_peers(p.store.replace("adjusted_close_series", p.adjusted_close_series()))


def walk_forward_forecast(spark: SparkSession, folder: str) -> DataFrame:
    p, built = _with_features(spark, folder, {"feature_snapshot"})
    rows = forecast.forecast_rows(built, p.stored("adjusted_close_series"))  # the closes that the features were built from
    return forecast.forecasts(p.store.replace("forecast_rows", rows))


# -- ledger and readiness ---------------------------------------------------------------------------------

def latest_runs_by_job_date(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.latest_runs_by_job_date(Tables(spark, folder).run_ledger)


def corporate_action_sync_preflight(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.corporate_action_sync_preflight(Tables(spark, folder).run_ledger,
                                                  date_frame(spark, SPAN_START, SPAN_END))


def preflight_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.preflight_summary(Tables(spark, folder).run_ledger)


def run_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.run_rollup(Tables(spark, folder).run_ledger, SPAN_START, SPAN_END)


def discover_catchup_dates(spark: SparkSession, folder: str, end=None, start=None, include_research_ready=False,
                           include_unsynced=False) -> DataFrame:
    """Open dates needing a build; the end defaults to the last day of the stored calendar."""
    t = Tables(spark, folder)
    if end is None:
        end = t.market_days.agg(F.max("trade_date")).first()[0]
    if end is None:  # an empty calendar has no dates to build
        return spark.createDataFrame([], "trade_date date, reason string")
    return discover_dates(t, end, start, include_research_ready, include_unsynced)


def discover_dates(t: Tables, end, start=None, include_research_ready=False, include_unsynced=False) -> DataFrame:
    """Catch-up discovery; when the status tables cannot be read, every weekday of the range."""
    end_d = as_date(end)
    start_d = as_date(start) if start is not None else end_d - dt.timedelta(days=30)
    if start_d > end_d:
        raise ValueError(f"start {start_d} is after end {end_d}")
    try:
        candidates = calendar.open_sessions_in_range(t.market_days, start_d, end_d)
        return ledger.discover_catchup_dates(candidates, t.ready_status, t.run_ledger, include_research_ready,
                                             include_unsynced)
    except AnalysisException:
        weekdays = calendar.weekday_calendar(t.spark, start_d, end_d).where("is_open")
        return weekdays.select("trade_date", F.lit("all").alias("reason"))


def stale_build_dates(spark: SparkSession, folder: str, dates=None) -> DataFrame:
    """Dates to build again, out of the given ones or of all that the run ledger names."""
    p = Pipeline(spark, folder, publish=set())
    typed = p.store.replace("received_bars", normalize.normalize_price_feed(p.feed("price_feed"), ["received_at"]))
    built = coverage.built_dates(p.stored("run_ledger"))
    if dates is not None:
        built = built.join(explicit_dates(spark, dates), "trade_date", "left_semi")
    return coverage.stale_build_dates(typed, p.active(), p.stored("action_events"), built, p.stored("ready_status"))


def weekday_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """The generated weekday calendar over the days the calendar feed was requested for."""
    bounds = Tables(spark, folder).calendar_feed.agg(F.min("requested_date").alias("a"),
                                                     F.max("requested_date").alias("b")).first()
    return calendar.weekday_calendar(spark, bounds["a"], bounds["b"])


def update_research_ready_status(spark: SparkSession, folder: str) -> DataFrame:
    p = _with_universe(spark, folder)
    p.ingest_index_daily()
    dates = p.weekdays()
    p.validate_daily_market_data(dates)
    p.build_universe_snapshot(dates)
    p.build_feature_snapshot(dates)
    return p.update_research_ready_status(dates)



# -- end-of-day build ------------------------------------------------------------------------------------

DEFAULT_RUN_DATE = dt.date(2025, 6, 2)


def eod_run_date(spark: SparkSession, folder: str, day=DEFAULT_RUN_DATE) -> DataFrame:
    from eodlake.plans import eod
    return eod.eod_run_date(spark, folder, day)


def eod_catchup(spark: SparkSession, folder: str, dates=None, end=None, start=None, store: Store | None = None,
                run_ts=None) -> DataFrame:
    """The build over explicit dates, else the discovered ones (end defaults to the stored calendar's last day).

    Given the store of an earlier run, it resumes from the first date that failed or wasn't reached.
    """
    from eodlake.plans import eod
    if dates is None:
        found = discover_catchup_dates(spark, folder, end=end, start=start)
        dates = [r["trade_date"] for r in found.select("trade_date").collect()]
    return eod.eod_catchup(spark, folder, dates, run_ts, store)


# -- streams ---------------------------------------------------------------------------------------------

def stream_price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Read the price feed as a stream and return the maintained latest bars once it is drained."""
    from eodlake.sources.store import Store
    from eodlake.streaming import prices as stream_prices
    store = Store(spark)
    stream = stream_table(spark, folder, "price_feed")
    query = stream_prices.start_price_bar_stream(stream, store, store.path("_checkpoints/price_bars"))
    query.awaitTermination()
    return stream_prices.maintained_bars(store)


def stream_action_events(spark: SparkSession, folder: str) -> DataFrame:
    """Read the action feed as a stream, merge completed days, and return the events once drained."""
    from eodlake.streaming import actions as stream_actions
    p = Pipeline(spark, folder, publish=set())
    stored = p.stored("action_events")
    preferred = instruments.preferred_instrument_by_symbol(p.master())
    stream = stream_table(spark, folder, "action_feed")
    query = stream_actions.start_action_event_stream(stream, p.store, stored, preferred,
                                                     p.store.path("_checkpoints/action_events"), p.run_ts)
    query.awaitTermination()
    stream_actions.merge_completed_days(p.store, stored, preferred, p.run_ts, final=True)
    return stream_actions.maintained_events(p.store).select(*A.EVENT_COLUMNS, "change")
