"""Rolling features, JSON unwrapping and store semantics on hand-built rows (made up for the tests)."""

import datetime as dt
import math

from pyspark.sql import functions as F

from eodlake.operators import features
from eodlake.sources.feeds import unwrap_feed, unwrap_status_feed
from eodlake.sources.store import Store


def _series(spark, rows):
    df = spark.createDataFrame(rows, "instrument_id long, trade_date date, adj_close double, turnover double")
    return df


def _days(n, start=dt.date(2024, 1, 1)):
    return [start + dt.timedelta(days=i) for i in range(n)]


def _no_bench(spark):
    return spark.createDataFrame([], "trade_date date, bench_ret_20d double, bench_base_date date")


def _by_row(df):
    return {r["trade_date"]: r for r in df.collect()}


def test_returns_and_breakout(spark):
    days = _days(61)
    s = _series(spark, [(1, d, 100.0 + i, 1.0) for i, d in enumerate(days)])
    rows = _by_row(features.feature_panel(s, _no_bench(spark)))
    assert rows[days[4]]["ret_5d"] is None and abs(rows[days[5]]["ret_5d"] - 0.05) < 1e-12
    assert rows[days[19]]["ret_20d"] is None and abs(rows[days[20]]["ret_20d"] - 0.20) < 1e-12
    assert rows[days[59]]["ret_60d"] is None and abs(rows[days[60]]["ret_60d"] - 0.60) < 1e-12
    assert not rows[days[19]]["breakout_20d"] and rows[days[20]]["breakout_20d"]


def test_zero_base_and_constant_breakout(spark):
    days = _days(25)
    s = _series(spark, [(1, d, 0.0 if i == 0 else 50.0, None) for i, d in enumerate(days)])
    rows = _by_row(features.feature_panel(s, _no_bench(spark)))
    assert rows[days[5]]["ret_5d"] is None and rows[days[6]]["ret_5d"] == 0.0
    flags = [rows[d]["breakout_20d"] for d in days]
    assert flags[:20] == [False] * 20 and all(flags[21:])
    assert all(rows[d]["adv_20d"] is None for d in days)


def test_volatility_and_adv(spark):
    days = _days(22)
    prices, p = [], 100.0
    for i in range(22):
        prices.append(p)
        p = p * (1.1 if i % 2 == 0 else 0.9)
    s = _series(spark, [(1, d, prices[i], float(i + 1)) for i, d in enumerate(days)])
    rows = _by_row(features.feature_panel(s, _no_bench(spark)))
    assert rows[days[19]]["vol_20d"] is None
    assert abs(rows[days[20]]["vol_20d"] - 0.1 * math.sqrt(20 / 19)) < 1e-9
    assert rows[days[18]]["adv_20d"] is None and rows[days[19]]["adv_20d"] == 10.5
    gap = _series(spark, [(1, d, 10.0, None if i == 5 else 1.0) for i, d in enumerate(days)])
    assert _by_row(features.feature_panel(gap, _no_bench(spark)))[days[21]]["adv_20d"] is None


def test_breakout_stays_within_instrument(spark):
    old = [(1, d, 500.0, 1.0) for d in _days(30)]
    new = [(2, d, 900.0, 1.0) for d in _days(3, dt.date(2024, 3, 1))]
    rows = features.feature_panel(_series(spark, old + new), _no_bench(spark)).where("instrument_id = 2").collect()
    assert [r["breakout_20d"] for r in rows] == [False, False, False]


def test_relative_strength_on_same_date(spark):
    days = _days(22)
    s = _series(spark, [(1, d, 100.0 * (1.2 if i == 21 else 1.0), 1.0) for i, d in enumerate(days)])
    index_rows = spark.createDataFrame(
        [(d, "1001", "KOSPI", 100.0 * (1.1 if i == 21 else 1.0), 1) for i, d in enumerate(days) if i != 20],
        "trade_date date, index_code string, index_family string, close double, response_id long")
    bench = features.benchmark_return_20d(index_rows)
    rows = _by_row(features.feature_panel(s, bench))
    assert rows[days[20]]["relative_strength"] is None  # no index row that day
    assert abs(rows[days[21]]["relative_strength"] - 0.10) < 1e-9


def test_seven_month_history_guard(spark):
    old = _days(100, dt.date(2023, 1, 2))
    recent = _days(3, dt.date(2024, 1, 10))
    s = _series(spark, [(1, d, 100.0 + i, 1.0) for i, d in enumerate(old + recent)])
    members = spark.createDataFrame([(d, 1) for d in recent], "snapshot_date date, instrument_id long")
    out = features.build_feature_snapshot(s, _no_bench(spark), members).collect()
    assert len(out) == 3
    for r in out:
        assert (r["ret_5d"], r["ret_20d"], r["ret_60d"], r["vol_20d"], r["adv_20d"]) == (None,) * 5
        assert r["breakout_20d"] is False


def _responses(spark, bodies):
    return spark.createDataFrame([(i + 1, dt.date(2026, 3, 9), b) for i, b in enumerate(bodies)],
                                 "response_id long, requested_date date, body string")


def test_unwrap_feed_shapes(spark):
    bodies = ['[{"a": "1"}, 5, {"b": null, "c": {"d": [1]}}]', '{"data": [{"a": "x "}]}', '{"data": 5}',
              'not json', '"text"', "[]", '[1, 2]']
    rows = unwrap_feed(_responses(spark, bodies)).collect()
    got = sorted((r["response_id"], r["position"], r["ok"], None if r["record"] is None else dict(r["record"]))
                 for r in rows)
    assert got == [(1, 0, True, {"a": "1"}), (1, 2, True, {"b": None, "c": '{"d":[1]}'}),
                   (2, 0, True, {"a": "x "}), (3, -1, False, None), (4, -1, False, None), (5, -1, False, None)]


def test_numbers_stay_as_written(spark):
    record = ('{"a": 1.50, "b": -1E3, "c1": 12345678901234567890.123, "d": {"x": [1.0, "2.50", {"y": -0.10}]}, "e": "7.0", '
              '"f": "\\"1.0", "g": true, "h": [], "i": "\ue0001", "j": "-"}')
    kept = {"a": "1.50", "b": "-1E3", "c1": "12345678901234567890.123", "d": '{"x":[1.0,"2.50",{"y":-0.10}]}', "e": "7.0",
            "f": '"1.0', "g": "true", "h": "[]", "i": "\ue0001", "j": "-"}
    bodies = [f"[{record}]", f'{{"data": [5, {record}]}}', f'{{"n": 1.0, "data": [{record.replace(chr(0xE000), "x")}]}}']
    bodies.append("[" + ", ".join(['{"long": 1.10}'] * 50_000) + "]")
    for unwrap in (unwrap_feed, unwrap_status_feed):
        rows = unwrap(_responses(spark, bodies)).collect()
        got = {r["response_id"]: dict(r["record"]) for r in rows}
        assert got == {1: kept, 2: kept, 3: kept | {"i": "x1"}, 4: {"long": "1.10"}} and len(rows) == 50_003


def test_unwrap_status_feed(spark):
    bodies = ['{"status": "000", "message": "ok", "list": [{"a": "1"}]}', '{"status": "013", "message": "no data"}',
              '{"status": "020", "msg": "limit"}', '{"status": "020"}', '{"rows": []}', '[{"a": "2"}]']
    got = sorted((r["response_id"], r["position"], r["ok"], r["error"])
                 for r in unwrap_status_feed(_responses(spark, bodies)).collect())
    assert got == [(1, 0, True, None), (2, -1, False, "no data"), (3, -1, False, "limit"),
                   (4, -1, False, "unknown error"), (5, -1, False, "unsupported format"), (6, 0, True, None)]
    custom = _responses(spark, ['{"rsp_cd": "OK", "items": [{"a": "1"}]}'])
    rows = unwrap_status_feed(custom, status_key="rsp_cd", success_values=("OK",), list_key="items").collect()
    assert [(r["ok"], r["position"]) for r in rows] == [(True, 0)]


def test_date_partitions_replace_only_rewritten_dates(spark):
    store = Store(spark)
    schema = "trade_date date, v long"
    first = spark.createDataFrame([(dt.date(2026, 3, 9), 1), (dt.date(2026, 3, 10), 1)], schema)
    store.write_partitions("t", first, ["trade_date"])
    store.write_partitions("t", spark.createDataFrame([(dt.date(2026, 3, 10), 2)], schema), ["trade_date"])
    got = sorted((r["trade_date"].day, r["v"]) for r in store.read_partitions("t", "v long, trade_date date").collect())
    assert got == [(9, 1), (10, 2)]
    store.write_series("f", first, ["trade_date"], partitioned=False)
    store.write_series("f", spark.createDataFrame([(dt.date(2026, 3, 10), 2)], schema), ["trade_date"],
                       partitioned=False)
    assert sorted((r["trade_date"].day, r["v"]) for r in store.read("f").collect()) == [(9, 1), (10, 2)]
