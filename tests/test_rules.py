"""Operator rules on small hand-built rows (all rows here are made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eodlake.functions.events import affects_price, canonical_event_type, factor_event_type
from eodlake.functions.parse import parse_bool, parse_date, parse_double, parse_long, parse_time
from eodlake.operators import actions, ledger, quality
from eodlake.operators.merge import keyed_merge, number_rows
from eodlake.operators.universe import build_universe_snapshot

D = dt.date


def test_event_type_canonicalization(spark):
    raws = ["cash_dividend", "stock_split", "무상증자", "weird event", "", "   ", "stock split", " Cash Dividend ",
            "액면병합", "유상증자", "STOCK_CONSOLIDATION", "--x--"]
    df = spark.createDataFrame([(r,) for r in raws], "raw string")
    got = {r["raw"]: (r["c"], r["f"], r["a"]) for r in df.select(
        "raw", canonical_event_type(F.col("raw")).alias("c"), factor_event_type(F.col("raw")).alias("f"),
        affects_price(F.col("raw")).alias("a")).collect()}
    assert got["cash_dividend"] == ("DIVIDEND_CASH", "DIVIDEND_CASH", False)
    assert got["stock_split"] == ("SPLIT", "SPLIT", True)
    assert got["무상증자"] == ("BONUS_ISSUE", "BONUS_ISSUE", True)
    assert got["weird event"] == ("WEIRD_EVENT", "WEIRD_EVENT", False)
    assert got[""][0] == "UNKNOWN" and got["   "][0] == "UNKNOWN"
    assert got["stock split"] == ("STOCK_SPLIT", "SPLIT", True)
    assert got[" Cash Dividend "] == ("CASH_DIVIDEND", "DIVIDEND_CASH", False)
    assert got["액면병합"][1] == "REVERSE_SPLIT" and got["유상증자"][1] == "RIGHTS_ISSUE"
    assert got["STOCK_CONSOLIDATION"] == ("REVERSE_SPLIT", "REVERSE_SPLIT", True)
    assert got["--x--"][0] == "X"


def test_scalar_parsers(spark):
    rows = [("1,000",), ("nan",), ("inf",), (" 12.9 ",), ("-12.9",), ("1e3",), ("1e999",), (".5",), ("",), ("1d",),
            ("0x1p3",)]
    df = spark.createDataFrame(rows, "t string")
    got = {r["t"]: (r["d"], r["l"]) for r in df.select(
        "t", parse_double(F.col("t")).alias("d"), parse_long(F.col("t")).alias("l")).collect()}
    assert got["1,000"] == (None, None) and got["nan"] == (None, None) and got["inf"] == (None, None)
    assert got[" 12.9 "] == (12.9, 12) and got["-12.9"] == (-12.9, -12) and got["1e3"] == (1000.0, 1000)
    assert got["1e999"][0] is None and got[".5"] == (0.5, 0)
    assert got["1d"] == (None, None) and got["0x1p3"] == (None, None)
    dates = spark.createDataFrame([("20260309",), ("2026-3-9",), ("2026/03/09",), ("2026-13-01",), ("2026039",),
                                   (" 2026-03-09 ",)], "t string")
    got = {r["t"]: r["d"] for r in dates.select("t", parse_date(F.col("t")).alias("d")).collect()}
    assert got["20260309"] == got["2026-3-9"] == got["2026/03/09"] == got[" 2026-03-09 "] == D(2026, 3, 9)
    assert got["2026-13-01"] is None and got["2026039"] is None
    other = spark.createDataFrame([("Y", "9:00"), (" false ", "15:30:05"), ("maybe", "25:00")], "b string, t string")
    got = [(r["pb"], r["pt"]) for r in other.select(parse_bool(F.col("b")).alias("pb"),
                                                   parse_time(F.col("t")).alias("pt")).collect()]
    assert got == [(True, "09:00:00"), (False, "15:30:05"), (None, None)]


def _events(spark, rows):
    df = spark.createDataFrame(
        rows, "instrument_id long, event_type string, effective_date date, ex_date date, ratio double")
    return df.withColumn("ratio_value", F.col("ratio").cast("decimal(20,10)")).drop("ratio")


def test_cumulative_factor_rules(spark):
    ev = _events(spark, [
        (1, "SPLIT", D(2026, 3, 1), None, 2.0), (1, "BONUS_ISSUE", D(2026, 3, 5), None, 1.1),
        (2, "stock split", None, D(2026, 3, 2), 2.0), (2, "무상증자", D(2026, 3, 5), None, 1.1),
        (3, "DIVIDEND_CASH", D(2026, 3, 1), None, 5.0), (3, "SPLIT", D(2026, 3, 1), None, None),
        (3, "SPLIT", D(2026, 3, 1), None, -2.0), (3, "SPLIT", D(2026, 3, 20), None, 2.0),
        (4, "SPLIT", None, None, 2.0)])
    got = {r["instrument_id"]: (round(r["factor"], 10), r["event_count"])
           for r in actions.cumulative_factor_as_of(ev, D(2026, 3, 9)).collect()}
    assert got == {1: (2.2, 2), 2: (2.2, 2), 3: (1.0, 0), 4: (1.0, 0)}


def test_factor_applies_from_effective_date(spark):
    ev = _events(spark, [(1, "SPLIT", D(2026, 3, 12), D(2026, 3, 5), 2.0)])
    bars = spark.createDataFrame([(1, D(2026, 3, d)) for d in (4, 5, 11, 12, 13)] + [(9, D(2026, 3, 12))],
                                 "instrument_id long, trade_date date")
    got = {(r["instrument_id"], r["trade_date"].day): r["factor"]
           for r in actions.factor_on(bars, actions.factor_intervals(ev)).collect()}
    assert got == {(1, 4): 1.0, (1, 5): 1.0, (1, 11): 1.0, (1, 12): 2.0, (1, 13): 2.0, (9, 12): 1.0}


BAR_SCHEMA = ("trade_date date, instrument_id long, open double, high double, low double, close double, "
              "volume long, turnover double")


def test_quality_checks(spark):
    d1, d2, d3 = D(2026, 3, 9), D(2026, 3, 10), D(2026, 3, 11)
    bars = spark.createDataFrame([
        (d1, 1, 100.0, 110.0, 90.0, 105.0, 10, 1.0), (d1, 1, 100.0, 110.0, 90.0, 105.0, 10, 1.0),
        (d1, 1, 100.0, 110.0, 90.0, 105.0, 10, 1.0), (d1, 2, -1.0, 110.0, 90.0, 105.0, -5, 1.0),
        (d2, 3, 100.0, 99.0, 90.0, 95.0, 1, 1.0), (d2, 4, None, None, None, None, None, None)], BAR_SCHEMA)
    dates = spark.createDataFrame([(d1,), (d2,), (d3,)], "trade_date date")
    dup = {r["trade_date"]: (r["observed"], r["result"]) for r in quality.check_duplicate_bar_keys(bars, dates).collect()}
    assert dup == {d1: (2, "FAIL"), d2: (0, "PASS")}
    neg = {r["trade_date"]: r["observed"] for r in quality.check_negative_values(bars, dates).collect()}
    assert neg == {d1: 2, d2: 0}
    ohlc = {r["trade_date"]: (r["observed"], r["result"]) for r in quality.check_ohlc_relationship(bars, dates).collect()}
    # The bar with open -1 also has low above min(open, close, high).
    assert ohlc == {d1: (1, "FAIL"), d2: (1, "FAIL"), d3: (0, "WARN")}
    instruments = spark.createDataFrame([(i,) for i in range(100)], "instrument_id long")
    many = spark.createDataFrame([(d1, i) for i in range(80)] + [(d2, i) for i in range(90)],
                                 "trade_date date, instrument_id long")
    cov = {r["trade_date"]: r["result"] for r in quality.check_price_coverage(many, instruments, dates).collect()}
    assert cov == {d1: "WARN", d2: "PASS", d3: "WARN"}
    index_rows = spark.createDataFrame([], "trade_date date")
    v = quality.validate_daily_market_data(bars.where(F.lit(False)), index_rows, instruments,
                                           spark.createDataFrame([(d3,)], "trade_date date")).collect()
    assert sorted((r["subject"], r["check_name"], r["result"]) for r in v) == [
        ("index", "minimum_row_count", "WARN"), ("price", "expected_coverage", "WARN"),
        ("price", "minimum_row_count", "WARN")]
    assert {r["status"] for r in v} == {"WARNING"}


def test_universe_reasons(spark):
    d = D(2026, 3, 9)
    dates = spark.createDataFrame([(d,)], "trade_date date")
    raw = [(d, 1, 1, 0, 500.0, 5e7), (d, 2, 1, 1, 500.0, 1e8), (d, 3, 1, 2, 5000.0, None), (d, 4, 1, 3, 10.0, 2e8),
           (d, 5, 1, 4, 2000.0, 2e8), (d, 5, 1, 4, 2000.0, 2e8),  # a repeated row
           (d, 6, 1, 5, 2000.0, 2e8), (d, 6, 2, 0, 900.0, 2e8),  # passes first, fails in its last delivery
           (d, 7, 2, 1, 900.0, 2e8), (d, 7, 2, 2, 2000.0, 2e8)]
    bars = spark.createDataFrame(raw, "trade_date date, instrument_id long, response_id long, seq int, close double, turnover double")
    adj = spark.createDataFrame([(d, i, "ETF" if i == 4 else "COMMON", 2.0 if i == 2 else 1.0) for _, i, *_ in raw],
                                "trade_date date, instrument_id long, asset_type string, adjustment_factor double")
    inst = spark.createDataFrame([(i, f"00000{i}", "n", "KOSPI", "ACTIVE", True) for i in range(1, 8)],
                                 "instrument_id long, symbol string, name_kr string, market_code string, "
                                 "listing_status string, is_tradable boolean")
    out = build_universe_snapshot(bars, adj, inst, dates, min_price=1000, min_turnover=1e8, include_etf=False)
    got = sorted((r["instrument_id"], r["exclusion_reason"], r["included_flag"]) for r in out.collect())
    assert got == [(1, "below_min_price", False), (2, None, True), (3, "below_min_turnover", False),
                   (4, "etf_excluded", False), (5, None, True), (6, "below_min_price", False), (7, None, True)]


def test_keyed_merge_is_idempotent_and_null_safe(spark):
    stored = spark.createDataFrame([(1, None, "a"), (2, "x", "b")], "k1 long, k2 string, v string")
    incoming = spark.createDataFrame([(1, None, "A"), (3, "y", "C")], "k1 long, k2 string, v string")
    once = keyed_merge(stored, incoming, ["k1", "k2"], ["v"])
    got = sorted((r["k1"], r["k2"], r["v"], r["change"]) for r in once.collect())
    assert got == [(1, None, "A", "updated"), (2, "x", "b", "untouched"), (3, "y", "C", "inserted")]
    twice = keyed_merge(once.drop("change"), incoming, ["k1", "k2"], ["v"])
    assert sorted((r["k1"], r["k2"], r["v"]) for r in twice.collect()) == [(k, k2, v) for k, k2, v, _ in got]


def test_number_rows_matches_sorted_order(spark):
    keys = spark.createDataFrame([(f"{i:06d}", m) for i in range(0, 300, 7) for m in ("KOSPI", "ETF")],
                                 "symbol string, market string")
    got = [(r["symbol"], r["market"], r["row_no"]) for r in number_rows(keys, ["symbol", "market"], start=40)
           .orderBy("row_no").collect()]
    expected = sorted((r["symbol"], r["market"]) for r in keys.collect())
    assert [(s, m) for s, m, _ in got] == expected
    assert [n for _, _, n in got] == list(range(41, 41 + len(expected)))


def _ledger(spark, rows):
    df = spark.createDataFrame(
        rows, "ingest_run_id long, job_name string, target_date date, status string, row_count long")
    return df.withColumn("attempt_no", F.lit(1))


def test_sync_preflight_statuses(spark):
    led = _ledger(spark, [(1, "sync_corporate_action_events", D(2026, 3, 2), " warning ", 0),
                          (2, "sync_corporate_action_events", D(2026, 3, 3), "SUCCESS", 1),
                          (3, "sync_corporate_action_events", D(2026, 3, 3), "FAILED", 0)])
    dates = spark.createDataFrame([(D(2026, 3, d),) for d in (2, 3, 4)], "trade_date date")
    got = {r["trade_date"].day: (r["synced"], r["preflight_status"])
           for r in ledger.corporate_action_sync_preflight(led, dates).collect()}
    assert got == {2: (False, "WARNING"), 3: (False, "FAILED"), 4: (False, "MISSING")}


@pytest.mark.parametrize("outcomes,expected", [
    ([("SUCCESS", 10), ("WARNING", 20)], ("WARNING", 30, 2)),
    ([("SUCCESS", 10), ("FAILED", 0), ("SUCCESS", 10)], ("FAILED", 10, 2)),
    ([], ("WARNING", 0, 0)),
])
def test_run_rollup(spark, outcomes, expected):
    stages = ["sync_market_calendar", "sync_instrument_master", "ingest_daily_price_raw"]
    led = _ledger(spark, [(i + 1, stages[i], D(2026, 3, 9), s, n) for i, (s, n) in enumerate(outcomes)])
    r = ledger.run_rollup(led).first()
    assert (r["status"], r["total_rows"], r["outcomes"]) == expected


def test_discover_catchup_dates(spark):
    open_days = spark.createDataFrame([(D(2026, 3, d),) for d in (2, 3, 4)], "trade_date date")
    ready = spark.createDataFrame([(D(2026, 3, 2), True), (D(2026, 3, 3), False)],
                                  "trade_date date, research_ready boolean")
    led = _ledger(spark, [(1, "sync_corporate_action_events", D(2026, 3, 3), "success", 1)])
    got = sorted((r["trade_date"].day, r["reason"])
                 for r in ledger.discover_catchup_dates(open_days, ready, led).collect())
    assert got == [(3, "not_ready"), (4, "no_status")]
    both = spark.createDataFrame([(D(2026, 3, 2), True), (D(2026, 3, 3), True)], "trade_date date, research_ready boolean")
    got = sorted((r["trade_date"].day, r["reason"]) for r in ledger.discover_catchup_dates(
        open_days.where(F.dayofmonth("trade_date") < 4), both, led, include_unsynced=True).collect())
    assert got == [(2, "unsynced")]
