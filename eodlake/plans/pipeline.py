"""Stage jobs over a store: each stage reads its inputs, writes its table once and logs runs.

A :class:`Pipeline` binds the landed tables, a :class:`~eodlake.sources.store.Store`
and a run timestamp. Every stage method takes a range of dates and runs as one
set of Spark plans over that range; stage outputs are written and read back, so
later stages start from a short lineage and never recompute earlier ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eodlake.functions.dates import as_date, date_frame, history_floor
from eodlake.operators import actions as A
from eodlake.operators import adjust, calendar, features, instruments, ledger, normalize, prices, quality
from eodlake.operators import universe as U
from eodlake.operators.merge import keyed_merge
from eodlake.sources.store import Store, partition_text
from eodlake.sources.tables import Tables

MARKET_FEEDS = ("price_feed", "index_feed")
STORED_TABLES = ["instrument_master", "action_events", "market_days", "run_ledger", "ready_status"]
DAILY_MARKETS = ["KOSPI", "KOSDAQ", "ETF"]

RAW_SCHEMA = ("response_id long, seq int, requested_date date, instrument_id long, market_code string, "
              "open double, high double, low double, close double, volume long, turnover double, "
              "market_cap double, shares_outstanding long, data_source string, ingested_at timestamp, "
              "market_part string, year int, month string, trade_date date")
DELIVERED_SCHEMA = ("trade_date date, instrument_id long, market_code string, open double, high double, low double, "
                    "close double, volume long, turnover double, market_cap double, shares_outstanding long, "
                    "response_id long, seq int, deliveries long, requested_date date")
INDEX_SCHEMA = ("response_id long, requested_date date, index_code string, index_name string, "
                "index_family string, open double, high double, low double, close double, volume long, "
                "turnover double, data_source string, ingested_at timestamp, family_part string, year int, "
                "month string, trade_date date")
ADJUSTED_SCHEMA = ("instrument_id long, adj_open double, adj_high double, adj_low double, adj_close double, "
                   "adjustment_factor double, adjustment_version string, source_price_type string, "
                   "built_at timestamp, asset_type string, year int, month string, trade_date date")
FACTOR_SCHEMA = ("instrument_id long, cumulative_factor decimal(20,10), derived_from_event_count int, factor_version string, "
                 "trade_date date")
VALIDATION_SCHEMA = ("subject string, check_name string, observed long, result string, data_domain string, run_id long, "
                     "trade_date date")
UNIVERSE_SCHEMA = ("instrument_id long, symbol string, name_kr string, market_code string, asset_type string, "
                   "included_flag boolean, exclusion_reason string, universe_name string, snapshot_date date")
FEATURE_SCHEMA = ("instrument_id long, ret_5d double, ret_20d double, ret_60d double, vol_20d double, "
                  "adv_20d double, breakout_20d boolean, relative_strength_vs_benchmark double, "
                  "feature_set_name string, snapshot_date date")


def default_run_ts() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


def with_date_parts(df: DataFrame, date_name: str = "trade_date") -> DataFrame:
    return (df.withColumn("year", F.year(date_name))
            .withColumn("month", F.lpad(F.month(date_name).cast("string"), 2, "0")))


def open_store(spark: SparkSession, folder: str, root: str) -> Store:
    """A store at a path of its own, so that a later run can go on where an earlier one stopped."""
    tables = Tables(spark, folder)
    return Store(spark, root, {name: getattr(tables, name) for name in STORED_TABLES})


class Pipeline:
    """The end-of-day stages over one store."""

    def __init__(self, spark: SparkSession, folder: str, store: Store | None = None, run_ts=None,
                 feeds: dict[str, DataFrame] | None = None, publish: bool | set[str] = True,
                 typed: dict[str, DataFrame] | None = None):
        """``publish`` names the series tables written as Hive-style partitions (True: all);
        the others are kept as flat versioned tables with the same replace-by-date semantics.
        ``typed`` gives feeds that are typed already, under the names that :meth:`typed_feeds` uses."""
        self.spark = spark
        self.publish = publish
        self.tables = Tables(spark, folder)
        self.store = store or Store(spark, base={n: getattr(self.tables, n) for n in STORED_TABLES})
        self.run_ts = run_ts or default_run_ts()
        self.feeds = dict(feeds or {})
        self._memo: dict[str, DataFrame] = dict(typed or {})
        self._requested: dict[str, tuple] = {}
        self.last_runs: DataFrame | None = None

    def _partitioned(self, name: str) -> bool:
        return self.publish is True or (isinstance(self.publish, set) and name in self.publish)

    def write_series(self, name: str, df: DataFrame, partition_cols: list[str],
                     replace_keys: DataFrame | None = None) -> None:
        self.store.write_series(name, df, partition_cols, self._partitioned(name), replace_keys)

    def read_series(self, name: str, schema: str) -> DataFrame:
        stored = self.store.read_series(name, schema)
        if stored is None:
            return self.spark.createDataFrame([], schema)
        return stored

    # -- inputs ---------------------------------------------------------------------------------
    def feed(self, name: str) -> DataFrame:
        return self.feeds.get(name, getattr(self.tables, name))

    def stored(self, name: str) -> DataFrame:
        return self.store.read(name)

    def requested_span(self, start=None, end=None, feeds: tuple[str, ...] = MARKET_FEEDS) -> tuple:
        """start and end, each by default the first or last date that any of the feeds was requested for.

        Feeds without rows have no such dates, so the default is None then.
        """
        if start is None or end is None:
            for name in set(feeds) - set(self._requested):
                self._requested[name] = tuple(self.feed(name).agg(
                    F.min("requested_date"), F.max("requested_date")).first())
            known = [self._requested[name] for name in feeds if self._requested[name][0] is not None]
            start = min((first for first, _ in known), default=None) if start is None else start
            end = max((last for _, last in known), default=None) if end is None else end
        return start, end

    def action_span(self, start=None, end=None) -> tuple:
        """Days of a corporate-action sync; those on which only the market feeds were requested count as days without records."""
        return self.requested_span(start, end, ("action_feed", *MARKET_FEEDS))

    def weekdays(self, start=None, end=None) -> DataFrame:
        return date_frame(self.spark, *self.requested_span(start, end), weekdays_only=True)

    def run_dates(self, start, end) -> DataFrame:
        """Dates that get a run row: the date itself for a one-day run, else the weekdays of the range."""
        if start is not None and end is not None and as_date(start) == as_date(end):
            return date_frame(self.spark, start, end)
        return self.weekdays(start, end)

    def master(self) -> DataFrame:
        return self.stored("instrument_master")

    def active(self) -> DataFrame:
        return instruments.active_tradable_instruments(self.master())

    def _typed(self, name: str, parse, feed: str) -> DataFrame:
        """A feed typed once per pipeline and kept as a store table."""
        if name not in self._memo:
            self._memo[name] = self.store.replace(self._scratch(name), parse(self.feed(feed)))
        return self._memo[name]

    def normalized_prices(self) -> DataFrame:
        """The price feed typed once; the largest table, so its rows stay where they are."""
        name = "normalized_price_feed"
        if name not in self._memo:
            typed = self.store.replace(self._scratch("typed_price_rows"), normalize.typed_price_rows(self.feed("price_feed")))
            failed = self.store.replace(self._scratch("failed_price_batches"), normalize.failed_batches(typed))
            self._memo[name] = normalize.mark_failed_batches(typed, failed)
        return self._memo[name]

    def normalized_index(self) -> DataFrame:
        return self._typed("normalized_index_feed", normalize.normalize_index_feed, "index_feed")

    def calendar_records(self) -> DataFrame:
        return self._typed("calendar_records", normalize.normalize_calendar_feed, "calendar_feed")

    def instrument_records(self) -> DataFrame:
        return self._typed("instrument_records", instruments.instrument_records, "instrument_feed")

    def typed_feeds(self) -> dict[str, DataFrame]:
        """All feeds of the daily stages, typed."""
        return {"normalized_price_feed": self.normalized_prices(), "normalized_index_feed": self.normalized_index(),
                "calendar_records": self.calendar_records(), "instrument_records": self.instrument_records()}

    def _scratch(self, name: str) -> str:
        return f"{name}_{id(self):x}"

    def log_runs(self, runs: DataFrame, job_name: str, data_domain: str, order_no: int) -> DataFrame:
        rows = runs.select(F.lit(job_name).alias("job_name"), F.lit(data_domain).alias("data_domain"),
                           "target_date", "status", "row_count", F.lit(order_no).alias("order_no"))
        self.last_runs = self.store.append_runs(rows, self.run_ts)
        return self.last_runs

    # -- calendar and instruments ---------------------------------------------------------------
    def sync_market_calendar(self, start, end) -> DataFrame:
        rows = self.calendar_records()
        merged = calendar.sync_market_calendar(self.stored("market_days"), rows, start, end, self.run_ts)
        out = self.store.replace("market_days_merged", merged)
        self.store.replace("market_days", out.drop("change"))
        incoming = out.where(F.col("change") != "untouched").count()
        runs = date_frame(self.spark, start, end).select(
            "trade_date", F.lit("WARNING" if incoming == 0 else "SUCCESS").alias("status"),
            F.lit(incoming).alias("row_count"))
        self.log_runs(runs.withColumnRenamed("trade_date", "target_date"), "sync_market_calendar", "CALENDAR", 1)
        return out

    def instrument_sync(self, target_date):
        """Master sync from the latest snapshot on or before the date.

        Returns (merged master with change, incoming records with ids, failed flag).
        """
        feed = self.feed("instrument_feed")
        records = self.instrument_records()
        target = self.spark.createDataFrame([(as_date(target_date),)], "target_date date")
        snaps = instruments.snapshot_dates(feed, records, target)
        snap = snaps.first()
        stored = self.master()
        if snap is None or snap["failed"]:
            merged = stored.select(*instruments.MASTER_COLUMNS, F.lit("untouched").alias("change"))
            empty = instruments.incoming_instruments(records, snaps.where(F.lit(False)))
            return merged, empty.withColumn("instrument_id", F.lit(None).cast("long")), snap is not None
        incoming = instruments.incoming_instruments(records, snaps)
        merged = self.store.replace("instrument_master_merged", instruments.sync_instrument_master(stored, incoming))
        with_ids = self.store.replace("instruments_incoming", instruments.with_instrument_ids(incoming, merged))
        return merged, with_ids, False

    def _merge(self, name: str, incoming: DataFrame, keys: list[str]) -> None:
        """Upsert rows into a stored table by their keys; what earlier syncs left stays."""
        stored = self.store.read(name)
        values = [c for c in incoming.columns if c not in keys]
        self.store.replace(name, incoming if stored is None else keyed_merge(stored, incoming, keys, values).drop("change"))

    def sync_instrument_master(self, target_date) -> DataFrame:
        out, incoming, failed = self.instrument_sync(target_date)
        created = (self.master().select("instrument_id", "created_at"))
        self.store.replace("instrument_master",
                           out.drop("change").join(created, "instrument_id", "left")
                           .withColumn("created_at", F.coalesce("created_at", F.lit(self.run_ts).cast("timestamp"))))
        if not failed:
            self._merge("instrument_listing_history", instruments.instrument_listing_history(incoming),
                        ["instrument_id", "effective_from"])
            self._merge("etf_metadata", instruments.etf_metadata_rows(incoming), ["instrument_id"])
        n = 0 if failed else incoming.count()
        status = "FAILED" if failed else ("WARNING" if n == 0 else "SUCCESS")
        runs = self.spark.createDataFrame([(as_date(target_date), status, n)],
                                          "target_date date, status string, row_count long")
        self.log_runs(runs, "sync_instrument_master", "INSTRUMENT", 2)
        return out

    # -- corporate actions -------------------------------------------------------------------------
    def disclosure_records(self) -> DataFrame:
        return A.disclosure_records(self.feed("action_feed"))

    def mapped_disclosures(self, start=None, end=None) -> DataFrame:
        days = date_frame(self.spark, *self.action_span(start, end))
        preferred = instruments.preferred_instrument_by_symbol(self.master())
        return A.mapped_disclosures(self.disclosure_records(), preferred, days)

    def sync_corporate_action_events(self, start=None, end=None, log: bool = True) -> DataFrame:
        records = self.disclosure_records()
        days = date_frame(self.spark, *self.action_span(start, end))
        preferred = instruments.preferred_instrument_by_symbol(self.master())
        mapped = A.mapped_disclosures(records, preferred, days)
        stored = self.stored("action_events")
        merged = self.store.replace("action_events_merged", A.sync_corporate_action_events(stored, mapped, self.run_ts))
        self.store.replace("action_events", merged.drop("change"))
        if log:
            summary = A.action_sync_summary(records, mapped, stored, days)
            self.log_runs(summary.select(F.col("requested_date").alias("target_date"), "status",
                                         F.col("records").alias("row_count")),
                          "sync_corporate_action_events", "CORPORATE_ACTION", 0)
        return merged

    def action_sync_summary(self, start=None, end=None) -> DataFrame:
        records = self.disclosure_records()
        days = date_frame(self.spark, *self.action_span(start, end))
        preferred = instruments.preferred_instrument_by_symbol(self.master())
        mapped = A.mapped_disclosures(records, preferred, days)
        return A.action_sync_summary(records, mapped, self.stored("action_events"), days)

    def corporate_action_catchup(self, start=None, end=None) -> DataFrame:
        """Days from the first unprocessed or failed one, stopping after the first failure."""
        start, end = self.action_span(start, end)
        resume = None if start is None or end is None else self.resume_day("sync_corporate_action_events", start, end)
        if resume is None:
            return self.spark.createDataFrame(
                [], "requested_date date, status string, mapped long, inserted long, updated long, overall string")
        summary = self.action_sync_summary(resume, end)
        kept = self.store.replace("action_catchup_days", A.catchup_cut(summary))
        last = kept.agg(F.max("requested_date")).first()[0]
        if last is not None:
            self.sync_corporate_action_events(resume, last, log=False)
            self.log_runs(kept.select(F.col("requested_date").alias("target_date"), "status",
                                      F.col("records").alias("row_count")),
                          "sync_corporate_action_events", "CORPORATE_ACTION", 0)
        return kept.select("requested_date", "status", "mapped", "inserted", "updated", "overall")

    def resume_day(self, job_name: str, start, end):
        """First day of start..end without a SUCCESS or WARNING latest run of the job in this store's runs."""
        appended = self.store.read_partitions("run_ledger_appends", Store.LEDGER_SCHEMA)
        start_d, end_d = as_date(start), as_date(end)
        if appended is None:
            return start_d
        done = (ledger.latest_runs_by_job_date(appended)
                .where((F.col("job_name") == job_name) & F.col("status").isin("SUCCESS", "WARNING"))
                .select(F.col("target_date").alias("trade_date")))
        first = (date_frame(self.spark, start_d, end_d).join(done, "trade_date", "left_anti")
                 .agg(F.min("trade_date")).first()[0])
        return first

    # -- prices and index --------------------------------------------------------------------------
    def ingest_daily_price_raw(self, start=None, end=None, name: str = "daily_price_raw") -> DataFrame:
        """Write mapped bars by market, year, month and date; quarantine failed batches; log runs.

        Keys that match no instrument are stored as ``unmapped_price_symbols`` by requested date.
        """
        start, end = self.requested_span(start, end, ("price_feed",))
        normalized = self.normalized_prices()
        in_range = prices.in_requested_range(normalized, start, end)
        self.store.write_partitions("price_quarantine", in_range.where(~F.col("batch_ok")), ["requested_date"])
        active = self.active()
        raw = prices.ingest_daily_price_raw(normalized, active, self.run_ts, start, end)
        staged = with_date_parts(raw).withColumn("market_part", partition_text(F.col("market_code")))
        requested = self.run_dates(start, end)
        self.write_series(name, staged, ["market_part", "year", "month", "trade_date"], requested.select("trade_date"))
        self.write_series("unmapped_price_symbols", prices.unmapped_price_symbols(in_range, active), ["requested_date"],
                          requested.select(F.col("trade_date").alias("requested_date")))
        accepted = prices.in_requested_range(normalized, start, end).where(F.col("batch_ok"))
        mapped = prices.map_instruments(accepted, active)
        per_day = mapped.groupBy("requested_date").agg(
            F.count("instrument_id").alias("_rows"), F.count_if(F.col("instrument_id").isNull()).alias("_unmapped"))
        runs = (requested.withColumnRenamed("trade_date", "requested_date").join(per_day, "requested_date", "left")
                .select(F.col("requested_date").alias("target_date"),
                        F.when(F.coalesce("_rows", F.lit(0)) == 0, F.lit("FAILED"))
                        .when(F.col("_unmapped") > 0, F.lit("WARNING")).otherwise(F.lit("SUCCESS")).alias("status"),
                        F.coalesce("_rows", F.lit(0)).alias("row_count")))
        self.log_runs(runs, "ingest_daily_price_raw", "DAILY_PRICE", 3)
        return self.raw_bars(name)

    def current_daily_bars(self, start=None, end=None) -> DataFrame:
        """Load requested dates and return one current bar per trade date and instrument.

        What each requested date brought is stored apart, so loading a date again replaces just that, loads may
        come in any order, and a late row changes nothing but the bar of its own key.
        """
        raw = prices.ingest_daily_price_raw(self.normalized_prices(), self.active(), self.run_ts, start, end)
        self.store.write_partitions("delivered_bars", prices.delivered_bars(raw), ["requested_date"])
        return prices.current_daily_bars(self.store.read_partitions("delivered_bars", DELIVERED_SCHEMA))

    def raw_bars(self, name: str = "daily_price_raw", dates: DataFrame | None = None) -> DataFrame:
        return self._spanned(self.read_series(name, RAW_SCHEMA), dates)

    @staticmethod
    def _spanned(rows: DataFrame, dates: DataFrame | None) -> DataFrame:
        """Rows between the first and the last of the dates, as literals, so that only their partitions are read."""
        if dates is None:
            return rows
        first, last = dates.agg(F.min("trade_date"), F.max("trade_date")).first()
        return rows.where(F.col("trade_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))

    def ingest_index_daily(self, start=None, end=None) -> DataFrame:
        start, end = self.requested_span(start, end, ("index_feed",))
        rows = prices.ingest_index_daily(self.normalized_index(), self.run_ts, start, end)
        staged = with_date_parts(rows).withColumn("family_part", partition_text(F.col("index_family")))
        self.write_series("index_daily", staged, ["family_part", "year", "month", "trade_date"],
                          self.run_dates(start, end))
        per_day = rows.groupBy("requested_date").agg(F.count(F.lit(1)).alias("_rows"))
        runs = (self.run_dates(start, end).withColumnRenamed("trade_date", "requested_date")
                .join(per_day, "requested_date", "left")
                .select(F.col("requested_date").alias("target_date"),
                        F.when(F.coalesce("_rows", F.lit(0)) == 0, F.lit("FAILED")).otherwise(F.lit("SUCCESS"))
                        .alias("status"), F.coalesce("_rows", F.lit(0)).alias("row_count")))
        self.log_runs(runs, "ingest_index_daily", "INDEX", 4)
        return self.index_rows()

    def index_rows(self, dates: DataFrame | None = None) -> DataFrame:
        return self._spanned(self.read_series("index_daily", INDEX_SCHEMA), dates)

    def daily_bars(self) -> DataFrame:
        """Raw bars of the markets the daily stages read; other markets are never read."""
        return self.raw_bars().where(F.col("market_part").isin(DAILY_MARKETS)
                                     & F.col("market_code").isin(DAILY_MARKETS))

    # -- validation --------------------------------------------------------------------------------
    def validate_daily_market_data(self, dates: DataFrame, run_id: int = 0, on_time: bool = False) -> DataFrame:
        """Check each date and store its results under the run id, beside those of other runs.

        With ``on_time``, a date is judged by what was requested by then, without later deliveries.
        """
        bars, index_rows = self.raw_bars(dates=dates), self.index_rows(dates)
        if on_time:
            bars, index_rows = (rows.where(F.col("requested_date") <= F.col("trade_date")) for rows in (bars, index_rows))
        results = quality.validate_daily_market_data(bars, index_rows, self.active(), dates)
        stored = results.select("subject", "check_name", "observed", "result", "data_domain",
                                F.lit(run_id).cast("long").alias("run_id"), "trade_date")
        self.write_series("data_validation_result", stored, ["data_domain", "run_id", "trade_date"])
        status = results.groupBy("trade_date").agg(F.first("status").alias("status"),
                                                   F.count(F.lit(1)).alias("row_count"))
        self.log_runs(status.withColumnRenamed("trade_date", "target_date"), "validate_daily_market_data",
                      "DAILY_PRICE", 5)
        return results

    def validation_results(self, dates: DataFrame | None = None, data_domain: str | None = None) -> DataFrame:
        """Stored results of all validation runs, of the given dates and domain if they are given."""
        rows = self.read_series("data_validation_result", VALIDATION_SCHEMA)
        if data_domain is not None:
            rows = rows.where(F.col("data_domain") == F.lit(data_domain))
        if dates is not None:
            rows = rows.join(F.broadcast(dates.select("trade_date").distinct()), "trade_date", "left_semi")
        return rows.select("trade_date", "data_domain", "subject", "check_name", "run_id", "observed", "result")

    # -- adjustment, universe, features ------------------------------------------------------------
    def build_price_adjustment_factor(self, dates: DataFrame,
                                      factor_version: str = adjust.DEFAULT_FACTOR_VERSION) -> DataFrame:
        """Store each date's factors under the version; only partitions of that version and these dates change."""
        built = adjust.build_price_adjustment_factor(self.raw_bars(dates=dates), self.stored("action_events"), dates,
                                                     factor_version)
        replaced = dates.select("trade_date", F.lit(factor_version).alias("factor_version"))
        self.write_series("price_adjustment_factor", built, ["factor_version", "trade_date"], replaced)
        stored = self.factors([factor_version], dates)
        preflight = ledger.corporate_action_sync_preflight(self.store.ledger(), dates)
        per_day = stored.groupBy("trade_date").agg(F.count(F.lit(1)).alias("_rows"))
        runs = (dates.join(per_day, "trade_date", "left").join(preflight, "trade_date", "left")
                .select(F.col("trade_date").alias("target_date"),
                        F.when(F.coalesce("_rows", F.lit(0)) == 0, F.lit("FAILED"))
                        .when(~F.col("synced"), F.lit("WARNING")).otherwise(F.lit("SUCCESS")).alias("status"),
                        F.coalesce("_rows", F.lit(0)).alias("row_count")))
        self.log_runs(runs, "build_price_adjustment_factor", "ADJUSTED", 6)
        return stored

    def factors(self, versions: list[str] | None = None, dates: DataFrame | None = None) -> DataFrame:
        """Stored factors, of the given versions and dates if they are given."""
        stored = self.read_series("price_adjustment_factor", FACTOR_SCHEMA)
        if versions is not None:
            stored = stored.where(F.col("factor_version").isin(versions))
        if dates is not None:
            stored = stored.join(F.broadcast(dates.select("trade_date").distinct()), "trade_date", "left_semi")
        return stored.select("trade_date", "instrument_id", "factor_version", "cumulative_factor", "derived_from_event_count")

    def build_daily_price_adjusted(self, dates: DataFrame,
                                   adjustment_version: str = adjust.DEFAULT_FACTOR_VERSION) -> DataFrame:
        built = adjust.build_daily_price_adjusted(self.raw_bars(dates=dates), self.factors([adjustment_version], dates), dates, self.run_ts,
                                                  adjustment_version)
        self.write_series("daily_price_adjusted", with_date_parts(built), ["asset_type", "year", "month", "trade_date"],
                          dates.select("trade_date"))
        stored = self.adjusted(dates).join(dates, "trade_date", "left_semi")
        self._log_counts(stored, dates, "build_daily_price_adjusted", "ADJUSTED", 7, "trade_date")
        return stored

    def adjusted(self, dates: DataFrame | None = None) -> DataFrame:
        return self._spanned(self.read_series("daily_price_adjusted", ADJUSTED_SCHEMA), dates)

    def _log_counts(self, stored: DataFrame, dates: DataFrame, job: str, domain: str, order_no: int,
                    date_name: str) -> None:
        """Log a run row per date with its number of rows, counted in what was stored so that nothing is built again."""
        per_day = stored.groupBy(F.col(date_name).alias("trade_date")).agg(F.count(F.lit(1)).alias("_rows"))
        runs = dates.join(per_day, "trade_date", "left").select(
            F.col("trade_date").alias("target_date"),
            F.when(F.coalesce("_rows", F.lit(0)) == 0, F.lit("FAILED")).otherwise(F.lit("SUCCESS")).alias("status"),
            F.coalesce("_rows", F.lit(0)).alias("row_count"))
        self.log_runs(runs, job, domain, order_no)

    def build_universe_snapshot(self, dates: DataFrame, universe_name: str = U.DEFAULT_UNIVERSE,
                                min_price: float = U.DEFAULT_MIN_PRICE, min_turnover: float = U.DEFAULT_MIN_TURNOVER,
                                include_etf: bool = True, instrument_table: DataFrame | None = None) -> DataFrame:
        inst = instrument_table if instrument_table is not None else self.active()
        built = U.build_universe_snapshot(self.raw_bars(dates=dates), self.adjusted(dates), inst, dates, universe_name,
                                          min_price, min_turnover, include_etf)
        self.write_series("universe_snapshot", built, ["universe_name", "snapshot_date"], dates.select(
            F.lit(universe_name).alias("universe_name"), F.col("trade_date").alias("snapshot_date")))
        stored = self.universe(universe_name, dates)
        self._log_counts(stored, dates, "build_universe_snapshot", "UNIVERSE", 8, "snapshot_date")
        return stored

    def universe(self, universe_name: str, dates: DataFrame | None = None) -> DataFrame:
        out = self.read_series("universe_snapshot", UNIVERSE_SCHEMA).where(F.col("universe_name") == universe_name)
        if dates is not None:
            out = out.join(dates.select(F.col("trade_date").alias("snapshot_date")), "snapshot_date", "left_semi")
        return out

    def latest_bars(self, since: DataFrame | None = None) -> DataFrame:
        """The last delivery of every bar; with ``since``, of trade dates in the seven months that its dates may see."""
        typed = self.normalized_prices()
        if since is not None:
            first = since.agg(F.min(history_floor(F.col("trade_date")))).first()[0]
            typed = typed.where(F.col("trade_date") >= F.lit(first).cast("date"))
        return prices.latest_price_bar(typed, with_arrival=True)

    def adjusted_close_series(self, since: DataFrame | None = None) -> DataFrame:
        latest = self.latest_bars(since)
        return features.adjusted_close_series(latest, self.active(), self.stored("action_events"))

    def benchmark(self, family: str = "KOSPI") -> DataFrame:
        return features.benchmark_return_20d(self.index_rows(), family)

    def build_feature_snapshot(self, dates: DataFrame, feature_set_name: str = "core_v1",
                               universe_name: str = U.DEFAULT_UNIVERSE) -> DataFrame:
        members = U.universe_members(self.universe(universe_name, dates))
        series = self.store.replace("adjusted_close_series", self.adjusted_close_series(since=dates))
        built = features.build_feature_snapshot(series, self.benchmark(), members, feature_set_name)
        self.write_series("feature_snapshot", built, ["feature_set_name", "snapshot_date"], dates.select(
            F.lit(feature_set_name).alias("feature_set_name"), F.col("trade_date").alias("snapshot_date")))
        stored = self.feature_snapshot(feature_set_name, dates)
        self._log_counts(stored, dates, "build_feature_snapshot", "FEATURE", 9, "snapshot_date")
        return stored

    def feature_snapshot(self, feature_set_name: str, dates: DataFrame | None = None) -> DataFrame:
        out = self.read_series("feature_snapshot", FEATURE_SCHEMA).where(F.col("feature_set_name") == feature_set_name)
        if dates is not None:
            out = out.join(dates.select(F.col("trade_date").alias("snapshot_date")), "snapshot_date", "left_semi")
        return out

    # -- readiness ---------------------------------------------------------------------------------
    def update_research_ready_status(self, dates: DataFrame, require_sync: bool = True,
                                     feature_set_name: str = "core_v1") -> DataFrame:
        validation = self.validation_results(dates, "DAILY_PRICE").where(F.col("run_id") == 0)
        preflight = ledger.corporate_action_sync_preflight(self.store.ledger(), dates) if require_sync else None
        status = ledger.research_ready_status(
            dates, self.stored("market_days"), self.active(), self.raw_bars(dates=dates),
            validation, self.adjusted(dates), self.feature_snapshot(feature_set_name), preflight)
        status = self.store.replace("research_ready_status_run", status)
        stored = self.stored("ready_status")
        merged = keyed_merge(stored, status, ["trade_date"],
                             [c for c in status.columns if c != "trade_date"]).drop("change")
        self.store.replace("ready_status", merged)
        runs = status.select(F.col("trade_date").alias("target_date"),
                             F.when(F.col("research_ready"), F.lit("SUCCESS")).otherwise(F.lit("WARNING"))
                             .alias("status"), F.lit(1).alias("row_count"))
        self.log_runs(runs, "update_research_ready_status", "READINESS", 10)
        return status
