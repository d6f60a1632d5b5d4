"""Master, calendar and disclosure syncs on made-up feed responses (all rows here are invented)."""

import datetime as dt
import json

from pyspark.sql import functions as F

from eodlake.operators import actions, calendar, instruments
from eodlake.operators.normalize import normalize_calendar_feed

D = dt.date
MASTER_SCHEMA = ("instrument_id long, symbol string, name_kr string, market_code string, asset_type string, "
                 "listing_status string, is_tradable boolean, base_currency string, listing_date date, "
                 "delisting_date date, created_at timestamp")


def _responses(spark, rows):
    return spark.createDataFrame([(rid, day, json.dumps(body, ensure_ascii=False)) for rid, day, body in rows],
                                 "response_id long, requested_date date, body string")


def _master(spark):
    return spark.createDataFrame([
        (7, "000001", "old name", "KOSPI", "COMMON", "ACTIVE", True, "KRW", D(2020, 1, 1), None, None),
        (9, "000002", "kept", "KOSDAQ", "COMMON", "ACTIVE", True, "KRW", None, None, None)], MASTER_SCHEMA)


def test_instrument_sync_updates_inserts_and_numbers_new_keys(spark):
    feed = _responses(spark, [
        (1, D(2026, 3, 2), [{"symbol": "000001", "name_kr": "stale", "market_code": "KOSPI", "asset_type": "COMMON",
                             "listing_status": "ACTIVE", "is_tradable": "Y"}]),
        (2, D(2026, 3, 9), {"data": [
            {"ticker": "000001", "name": "new name", "market": "KOSPI", "asset": "COMMON", "status": "HALTED",
             "tradable": "N"},
            {"isu_cd": "000300", "itms_nm": "etf b", "mrkt": "ETF", "instrument_type": "ETF", "status": "ACTIVE",
             "trade_flag": "1", "is_etf": "true", "expense_ratio": "0.00125", "list_date": "20260301"},
            {"symbol": "000200", "name_kr": "etf a", "market_code": "ETF", "asset_type": "ETF",
             "listing_status": "ACTIVE", "is_tradable": "true", "is_etf": "t"}]}),
        (3, D(2026, 3, 20), "not a list")])
    records = instruments.instrument_records(feed)
    target = spark.createDataFrame([(D(2026, 3, 10),)], "target_date date")
    snaps = instruments.snapshot_dates(feed, records, target)
    assert [(r["snapshot_date"], r["failed"]) for r in snaps.collect()] == [(D(2026, 3, 9), False)]
    incoming = instruments.incoming_instruments(records, snaps)
    merged = instruments.sync_instrument_master(_master(spark), incoming)
    got = {r["symbol"]: (r["instrument_id"], r["name_kr"], r["listing_status"], r["is_tradable"], r["base_currency"],
                         r["listing_date"], r["change"]) for r in merged.collect()}
    assert got == {
        "000001": (7, "new name", "HALTED", False, "KRW", None, "updated"),
        "000002": (9, "kept", "ACTIVE", True, "KRW", None, "untouched"),
        "000200": (10, "etf a", "ACTIVE", True, "KRW", None, "inserted"),
        "000300": (11, "etf b", "ACTIVE", True, "KRW", D(2026, 3, 1), "inserted"),
    }
    with_ids = instruments.with_instrument_ids(incoming, merged)
    etf = {r["instrument_id"]: (r["leverage_type"], r["expense_ratio"])
           for r in instruments.etf_metadata_rows(with_ids).collect()}
    assert {k: (v[0], str(v[1]) if v[1] is not None else None) for k, v in etf.items()} == {
        10: ("NORMAL", None), 11: ("NORMAL", "0.0013")}
    history = {r["instrument_id"]: r["effective_from"]
               for r in instruments.instrument_listing_history(with_ids).collect()}
    assert history == {7: D(2026, 3, 10), 10: D(2026, 3, 10), 11: D(2026, 3, 1)}
    later = spark.createDataFrame([(D(2026, 3, 25),)], "target_date date")
    assert [r["failed"] for r in instruments.snapshot_dates(feed, records, later).collect()] == [True]


def test_calendar_sync_window_and_created_at(spark):
    stored = spark.createDataFrame(
        [(D(2026, 3, 2), True, "KRX", "09:00:00", "15:30:00", False, None, D(2026, 3, 3),
          dt.datetime(2025, 1, 1)),
         (D(2026, 2, 1), False, "KRX", None, None, False, None, None, dt.datetime(2025, 1, 1))],
        "trade_date date, is_open boolean, market_scope string, open_time string, close_time string, "
        "is_half_day boolean, prev_trade_date date, next_trade_date date, created_at timestamp")
    feed = _responses(spark, [
        (1, D(2026, 3, 1), [{"date": "20260302", "open_flag": "Y", "market_open": "9:00", "market_close": "15:30"},
                            {"date": "20260303", "open_flag": "Y", "half_day": "Y", "prev_open_date": "20260302"},
                            {"date": "20260220", "open_flag": "N"}]),
        (2, D(2026, 3, 20), [{"date": "20260303", "open_flag": "N"}])])
    rows = normalize_calendar_feed(feed)
    run_ts = dt.datetime(2026, 3, 5, 18, 0)
    out = {r["trade_date"]: r for r in calendar.sync_market_calendar(stored, rows, D(2026, 3, 3), D(2026, 3, 3),
                                                                     run_ts).collect()}
    assert out[D(2026, 3, 2)]["change"] == "updated" and out[D(2026, 3, 2)]["next_trade_date"] is None
    assert out[D(2026, 3, 2)]["created_at"] == dt.datetime(2025, 1, 1)
    assert out[D(2026, 3, 2)]["open_time"] == "09:00:00"
    assert out[D(2026, 3, 3)]["change"] == "inserted" and out[D(2026, 3, 3)]["is_open"] is True
    assert out[D(2026, 3, 3)]["is_half_day"] is True and out[D(2026, 3, 3)]["created_at"] == run_ts
    assert D(2026, 2, 20) not in out and out[D(2026, 2, 1)]["change"] == "untouched"


def test_disclosure_sync_counts_and_repeats(spark):
    master = spark.createDataFrame([
        (1, "000010", "a", "KOSPI", "COMMON", "ACTIVE", True, "KRW", None, None, None)], MASTER_SCHEMA)
    stored = spark.createDataFrame([], "instrument_id long, event_type string, announce_date date, ex_date date, "
                                       "effective_date date, ratio_value decimal(20,10), cash_value decimal(20,4), "
                                       "source string, raw_payload string, created_at timestamp")
    split = {"stock_code": "000010", "action_type": "stock split", "ex_dividend_date": "2026-03-10",
             "ratio": "2.0"}
    feed = _responses(spark, [
        (1, D(2026, 3, 2), {"status": "000", "list": [
            {"stock_code": "000010", "action_type": "Cash Dividend", "amount": "100"},
            {"stock_code": "999999", "action_type": "DIVIDEND", "amount": "5"}]}),
        (2, D(2026, 3, 3), [split, dict(split, ratio="2.5")]),
        (3, D(2026, 3, 4), {"status": "013", "message": "no data"})])
    records = actions.disclosure_records(feed)
    preferred = instruments.preferred_instrument_by_symbol(master)
    days = spark.createDataFrame([(D(2026, 3, d),) for d in (2, 3, 4, 5)], "trade_date date")
    mapped = actions.mapped_disclosures(records, preferred, days)
    summary = {r["requested_date"].day: (r["status"], r["records"], r["mapped"], r["inserted"], r["updated"],
                                          r["skipped"])
               for r in actions.action_sync_summary(records, mapped, stored, days).collect()}
    assert summary == {2: ("SUCCESS", 2, 1, 1, 0, 1), 3: ("SUCCESS", 2, 2, 1, 1, 0),
                       4: ("FAILED", 0, 0, 0, 0, 0), 5: ("WARNING", 0, 0, 0, 0, 0)}
    events = actions.sync_corporate_action_events(stored, mapped, dt.datetime(2026, 3, 5))
    got = sorted((r["event_type"], str(r["ratio_value"]), r["change"]) for r in events.collect())
    # Stored types are canonicalized once: "Cash Dividend" becomes CASH_DIVIDEND, "stock split" STOCK_SPLIT.
    assert got == [("CASH_DIVIDEND", "None", "inserted"), ("STOCK_SPLIT", "2.5000000000", "inserted")]
    payload = events.where(F.col("event_type") == "STOCK_SPLIT").first()["raw_payload"]
    assert json.loads(payload) == dict(split, ratio="2.5")
    cut = actions.catchup_cut(actions.action_sync_summary(records, mapped, stored, days)).collect()
    assert sorted(r["requested_date"].day for r in cut) == [2, 3, 4] and {r["overall"] for r in cut} == {"FAILED"}
