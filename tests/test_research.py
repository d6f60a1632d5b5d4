"""Research queries against plain computations on small rows, all made up for the test."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from eodlake.operators import backtest, features, instruments, prices, returns
from eodlake.plans import jobs
from tests.conftest import data_folder

START = dt.date(2025, 1, 1)
EVENTS = "instrument_id long, event_type string, ex_date date, effective_date date, ratio_value decimal(20,10), cash_value decimal(20,4)"
BARS = ("response_id long, seq int, requested_date date, trade_date date, symbol string, market_code string, asset_type string, "
        "open double, high double, low double, close double, volume long, turnover double, error_count int")
MASTER = "instrument_id long, symbol string, market_code string, asset_type string"


def day(n):
    return START + dt.timedelta(days=n)


def close_to(a, b):
    return a is None and b is None or a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def bar(response_id, seq, requested, traded, symbol, close, market="KOSPI", kind="COMMON", errors=0):
    return (response_id, seq, day(requested), day(traded), symbol, market, kind, close, close, close, close, 10, 1e6, errors)


def test_total_return_reinvests_each_dividend_once(spark):
    from decimal import Decimal as D
    closes = {0: 100.0, 1: 110.0, 2: 0.0, 4: 120.0, 7: 90.0}
    factor = {0: 1.0, 1: 1.0, 2: 1.0, 4: 2.0, 7: 2.0}
    series = spark.createDataFrame([(i, day(n), c, factor[n]) for i in (1, 2) for n, c in closes.items()],
                                   "instrument_id long, trade_date date, adj_close double, factor double")
    cash = lambda ex, effective, value, kind="CASH_DIVIDEND", who=1: (who, kind, ex, effective, None, value and D(value))
    events = spark.createDataFrame([
        cash(day(2), None, 5), cash(day(2), day(6), 5), cash(None, day(4), 3),  # the first two are one
        cash(day(0), None, 7), cash(day(-3), None, 7), cash(None, None, 7), cash(day(8), None, 7), cash(day(7), None, -1),
        cash(day(7), None, None), cash(day(7), None, 9, "SPLIT"), cash(day(5), None, 1, "현금배당")], EVENTS)
    found = {(r.instrument_id, r.trade_date): r for r in returns.total_return_series(series, events).collect()}
    assert len(found) == 8
    dividends = {0: 0, 1: 0, 4: 8, 7: 1}
    index, before = 100.0, 100.0
    for n, paid in dividends.items():
        index = index * (closes[n] + paid * factor[n]) / before if n else index
        before = closes[n]
        assert found[1, day(n)].dividend == paid and close_to(found[1, day(n)].tr_index, index)
        assert close_to(found[2, day(n)].tr_index, closes[n])


def test_price_jumps_and_events(spark):
    from decimal import Decimal as D
    closes = [(1, 0, 100.0), (1, 1, 50.0), (1, 2, 0.0), (1, 5, 25.0), (1, 6, 32.5), (1, 7, 42.26), (1, 8, 42.0), (1, 9, 42.0)]
    rows = spark.createDataFrame([(i, day(n), c) for i, n, c in closes], "instrument_id long, trade_date date, close double")
    split = lambda n, ratio, kind="SPLIT": (1, kind, day(n), None, ratio and D(ratio), None)
    events = spark.createDataFrame([split(1, 2), split(3, 2), split(3, 2), split(8, 1, "DIVIDEND_CASH"), split(0, 3), split(9, 1),
                                    split(8, -1), split(8, None)], EVENTS)
    found = {r.trade_date: r for r in returns.corporate_action_price_check(rows, events).collect()}
    assert {d: (r.events, r.expected_ratio, r.verdict) for d, r in found.items()} == {
        day(1): (1, 2.0, "matched"), day(5): (2, 4.0, "mismatched"), day(7): (0, 1.0, "no_event"), day(9): (1, 1.0, "matched")}
    assert found[day(5)].prev_trade_date == day(1) and found[day(5)].raw_move == -0.5 and found[day(5)].adjusted_move == 1.0


def _known_series(bars, master, until):
    """Last delivery of each trade date up to a day, of what was requested by then, for one symbol and market."""
    last = {}
    for row in sorted(bars):
        if until is None or row[2] <= until and row[3] <= until:
            last[row[3], row[4], row[5]] = row
    out = {}
    for (traded, symbol, market), row in last.items():
        for number, *key in master:
            if key == [symbol, market, row[6]]:
                out.setdefault(number, {})[traded] = row[10]
    return out


def _return(series, on, lag):
    days = sorted(series)
    if on not in series or days.index(on) < lag or series[days[days.index(on) - lag]] == 0:
        return None
    return series[on] / series[days[days.index(on) - lag]] - 1


@pytest.mark.parametrize("seed", range(3))
def test_restated_returns_are_those_of_every_day_computed_anew(spark, seed):
    draw = random.Random(seed)
    master = [(1, "000001", "KOSPI", "COMMON"), (2, "000001", "KOSPI", "ETF"), (3, "000002", "KOSPI", "COMMON")]
    bars = []
    for n in range(70):
        for symbol in ("000001", "000002"):
            if draw.random() < 0.9:
                bars.append(bar(n * 10, len(bars), n, n, symbol, float(draw.randint(90, 110))))
            if draw.random() < 0.25:  # late or corrected, some with another asset type, some requested before the trade date
                late = max(0, n - draw.choice([0, 1, 2, 9, 40, -1]))
                kind = draw.choice(["COMMON"] * 8 + ["ETF", "OTHER"])
                bars.append(bar(n * 10 + 1, len(bars), n, late, symbol, float(draw.choice([0, 95, 100, 105])), kind=kind))
    bars += bars[::9]
    frame = spark.createDataFrame(bars + [bar(0, 9999, 0, 50, "000001", 1.0, errors=1)], BARS)
    events = spark.createDataFrame([], EVENTS)
    versions = returns.bar_versions(frame, spark.createDataFrame(master, MASTER), events)
    found = {(r.instrument_id, r.trade_date): r for r in returns.restated_returns(versions).collect()}
    final, wanted = _known_series(bars, master, None), {}
    for number, series in final.items():
        for on in series:
            known = _known_series(bars, master, on).get(number, {})
            values = [_return(s, on, lag) for lag in (5, 20) for s in (known, series)]
            if not (close_to(*values[:2]) and close_to(*values[2:])):
                wanted[number, on] = values
    assert set(found) == set(wanted) and len(wanted) > 20
    assert all(close_to(a, b) for key, values in wanted.items() for a, b in zip(found[key][2:], values))


def test_momentum_portfolios(spark):
    draw = random.Random(3)
    days = [dt.date(2025, m, d) for m in (1, 2, 4, 5) for d in (3, 15, 27)]
    series = {(i, d): float(draw.randint(50, 150)) for i in range(1, 13) for d in days if i != 12 or d < dt.date(2025, 2, 20)}
    ret = {key: draw.choice([None, -0.1, 0.0, 0.0, 0.2, 0.3]) for key in series}
    included = {key: draw.random() < 0.8 and key[1].day != 27 for key in series}
    universe = spark.createDataFrame([(d, i, flag) for (i, d), flag in included.items()],
                                     "snapshot_date date, instrument_id long, included_flag boolean")
    closes = spark.createDataFrame([(i, d, c) for (i, d), c in series.items()], "instrument_id long, trade_date date, adj_close double")
    past = spark.createDataFrame([(i, d, r) for (i, d), r in ret.items()], "instrument_id long, trade_date date, ret_60d double")
    found = {(r.formation_date, r.quintile): r for r in backtest.momentum_quintile_backtest(universe, closes, past).collect()}
    formations = [dt.date(2025, m, 15) for m in (1, 2, 4, 5)]
    growth, wanted = {}, 0
    for on, until in zip(formations, formations[1:]):
        members = sorted((ret[i, on], i) for i in range(1, 13) if included.get((i, on)) and ret[i, on] is not None)
        groups = {}
        for rank, (_, i) in enumerate(members):
            last = max(d for j, d in series if j == i and d <= until)
            groups.setdefault(1 + 5 * rank // len(members), []).append(series[i, last] / series[i, on] - 1)
        for quintile, moves in groups.items():
            mean = sum(moves) / len(moves)
            growth[quintile] = growth.get(quintile, 1) * (1 + mean)
            row, wanted = found[on, quintile], wanted + 1
            assert row.members == len(moves) and close_to(row.ret, mean) and close_to(row.growth, growth[quintile])
    assert len(found) == wanted > 10


def test_states_become_ranges(spark):
    states = [(0, "a", "ACTIVE"), (0, "b", "ACTIVE"), (10, "b", "ACTIVE"), (20, "b", "HALTED"), (30, None, "HALTED"), (40, "b", "ACTIVE")]
    rows = [(n, at, day(n), "000001", "KOSPI", "COMMON", name, status, True, 0) for at, (n, name, status) in enumerate(states)]
    rows += [rows[2], (15, 0, day(15), "000001", "KOSPI", "COMMON", "x", "y", False, 1), (5, 0, day(5), None, "KOSPI", "COMMON", "n", "ACTIVE", None, 0)]
    frame = spark.createDataFrame(rows, "response_id long, position int, requested_date date, symbol string, market_code string, "
                                        "asset_type string, name_kr string, listing_status string, is_tradable boolean, error_count int")
    found = sorted((tuple(r) for r in instruments.instrument_state_history(frame).collect()), key=lambda r: (r[0] is None, r[3]))
    common = ("000001", "KOSPI", "COMMON")
    assert found == [(*common, day(0), day(19), "b", "ACTIVE", True, 2), (*common, day(20), day(29), "b", "HALTED", True, 1),
                     (*common, day(30), day(39), None, "HALTED", True, 1), (*common, day(40), None, "b", "ACTIVE", True, 1),
                     (None, "KOSPI", "COMMON", day(5), None, "n", "ACTIVE", None, 1)]


def test_damaged_keys_are_repaired(spark):
    master = spark.createDataFrame([(1, "000020", "KOSPI", "COMMON"), (2, "000030", "KOSPI", "COMMON"), (3, "000030", "KOSPI", "ETF")], MASTER)
    rows = [bar(1, 0, 1, 1, "20", 5.0), bar(1, 0, 1, 1, "20", 5.0), bar(1, 1, 1, 1, "　000020", 5.0, " kospi"), bar(1, 2, 1, 2, "20", 5.0),
            bar(1, 3, 1, 2, "000020", 5.0), bar(1, 4, 1, 1, "30", 5.0, kind="X"), bar(1, 5, 1, 1, "2O", 5.0), bar(1, 6, 1, 1, None, 5.0),
            bar(1, 7, 1, 1, "20", 5.0, errors=1), bar(1, 8, 1, 1, "000020", 5.0, None)]
    found = {r.seq: (r.instrument_id, r.outcome, r.fills_gap) for r in prices.recover_unmapped_prices(
        spark.createDataFrame(rows, BARS), master).collect()}
    assert found == {0: (1, "recovered", True), 1: (1, "recovered", True), 2: (1, "recovered", False), 4: (None, "ambiguous", False),
                     5: (None, "unknown", False), 6: (None, "unknown", False), 8: (None, "unknown", False)}


def test_forecasts_resolve_the_price_deliveries_once(spark, monkeypatch):
    calls, resolve = [], prices.latest_price_bar
    monkeypatch.setattr(prices, "latest_price_bar", lambda *args, **options: calls.append(args) or resolve(*args, **options))
    jobs.walk_forward_forecast(spark, data_folder("sf0.001"))
    assert len(calls) == 1
