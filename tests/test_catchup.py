"""A catch-up that stops at a failed date and resumes later ends in the same state as one uninterrupted run."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq

from eodlake.plans import jobs
from eodlake.plans.pipeline import (ADJUSTED_SCHEMA, FACTOR_SCHEMA, FEATURE_SCHEMA, INDEX_SCHEMA, RAW_SCHEMA, UNIVERSE_SCHEMA,
                                    VALIDATION_SCHEMA, open_store)
from tests.compare import CLOCK_COLUMNS, rows_of
from tests.conftest import data_folder

DATES = ["2025-06-02", "2025-06-09", "2025-06-10"]
SERIES = {"daily_price_raw": RAW_SCHEMA, "index_daily": INDEX_SCHEMA, "price_adjustment_factor": FACTOR_SCHEMA,
          "daily_price_adjusted": ADJUSTED_SCHEMA, "universe_snapshot": UNIVERSE_SCHEMA, "feature_snapshot": FEATURE_SCHEMA,
          "data_validation_result": VALIDATION_SCHEMA}
KEYED = ["market_days", "instrument_master", "instrument_listing_history", "etf_metadata", "ready_status"]


def _state(store):
    tables = {name: store.read_series(name, schema) for name, schema in SERIES.items()} | {name: store.read(name) for name in KEYED}
    return {name: rows_of([r.asDict() for r in rows.collect()], sorted(set(rows.columns) - CLOCK_COLUMNS), 6)
            for name, rows in tables.items()}


def test_resuming_after_a_failure_equals_one_run(spark, tmp_path):
    folder, late = data_folder("sf0.001"), tmp_path / "late"
    late.mkdir()
    for name in os.listdir(folder):
        if name != "price_feed.parquet":
            os.symlink(f"{folder}/{name}", late / name)
    feed = pq.read_table(f"{folder}/price_feed.parquet")  # the second date's prices haven't arrived yet
    pq.write_table(feed.filter(pc.not_equal(feed["requested_date"].cast("string"), DATES[1])), late / "price_feed.parquet")
    stopped = jobs.eod_catchup(spark, str(late), DATES, store=open_store(spark, folder, str(tmp_path / "a"))).collect()
    last = max(stopped, key=lambda r: (r.target_date, r.stage_no))
    assert (str(last.target_date), last.stage_no, last.status, last.overall) == (DATES[1], 3, "FAILED", "FAILED")
    resumed = open_store(spark, folder, str(tmp_path / "a"))
    rows = jobs.eod_catchup(spark, folder, DATES, store=resumed).collect()
    assert {str(r.target_date) for r in rows} == set(DATES[1:]) and len(rows) == 20
    whole = open_store(spark, folder, str(tmp_path / "b"))
    assert len(jobs.eod_catchup(spark, folder, DATES, store=whole).collect()) == 30
    expected = _state(whole)
    assert all(expected.values())
    found = _state(resumed)
    assert {name for name in expected if found[name] != expected[name]} == set()
    assert jobs.eod_catchup(spark, folder, DATES, store=resumed).count() == 0  # nothing is left to do
