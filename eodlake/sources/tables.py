"""Declared schemas of the landed feeds and stored tables, and a loader for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_RESPONSE = "response_id long, requested_date date, received_at timestamp"

SCHEMAS = {
    "price_feed": (
        "response_id long, seq int, requested_date date, received_at timestamp, trade_date string, "
        "symbol string, market_code string, asset_type string, open string, high string, low string, "
        "close string, volume string, turnover string, market_cap string, shares_outstanding string"),
    "index_feed": (
        f"{_RESPONSE}, trade_date string, index_code string, index_name string, index_family string, "
        "open string, high string, low string, close string, volume string, turnover string"),
    "instrument_feed": (f"{_RESPONSE}, body string"),
    "action_feed": (f"{_RESPONSE}, body string"),
    "calendar_feed": (f"{_RESPONSE}, body string"),
    "instrument_master": (
        "instrument_id long, symbol string, name_kr string, market_code string, asset_type string, "
        "listing_status string, is_tradable boolean, base_currency string, listing_date date, "
        "delisting_date date, created_at timestamp"),
    "action_events": (
        "instrument_id long, event_type string, announce_date date, ex_date date, effective_date date, "
        "ratio_value decimal(20,10), cash_value decimal(20,4), source string, raw_payload string, "
        "created_at timestamp"),
    "market_days": (
        "trade_date date, is_open boolean, market_scope string, open_time string, close_time string, "
        "is_half_day boolean, prev_trade_date date, next_trade_date date, created_at timestamp"),
    "run_ledger": (
        "ingest_run_id long, job_name string, data_domain string, target_date date, status string, "
        "attempt_no int, started_at timestamp, finished_at timestamp, row_count long, error_message string"),
    "ready_status": (
        "trade_date date, reference_ready boolean, raw_ready boolean, validated boolean, "
        "adjusted_ready boolean, feature_ready boolean, research_ready boolean, status_note string"),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table ``<folder>/<name>.parquet`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stream_table(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Read one landed table as a stream, be it a single file or a folder of files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # As a pattern, the path may name a file; a stream's plain path must be a folder.
    return reader.parquet(f"{folder.rstrip('/')}/{{{name}}}.parquet")


class Tables:
    """Lazy access to the landed tables of one folder: ``Tables(spark, folder).price_feed``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "folder"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]
