"""Gaps, stale builds, consolidated actions, studies and forecasts against plain computations; all rows are made up."""

import datetime as dt
import random
import statistics
from decimal import Decimal

import numpy as np
import pytest

from eodlake.operators import actions, coverage, forecast, peers, studies
from tests.test_research import MASTER, close_to, day

BARS = ("response_id long, seq int, received_at timestamp, trade_date date, symbol string, market_code string, asset_type string, "
        "open double, high double, low double, close double, volume long, turnover double, error_count int, batch_ok boolean")
EVENTS = ("instrument_id long, event_type string, announce_date date, ex_date date, effective_date date, ratio_value decimal(20,10), "
          "created_at timestamp")
SERIES = "instrument_id long, trade_date date, row_no int, adj_close double"


def at(n, hour=0):
    return dt.datetime.combine(day(n), dt.time(hour))


def bar(response_id, seq, received, traded, symbol, close=5.0, market="KOSPI", errors=0, ok=True):
    return (response_id, seq, received, day(traded), symbol, market, "COMMON", 1.0, 2.0, None, close, 10, None, errors, ok)


@pytest.mark.parametrize("seed", range(2))
def test_gaps_are_those_of_every_expected_session(spark, seed):
    draw = random.Random(seed)
    listed = {1: day(-9), 2: None, 3: day(12), 4: None, 5: day(99), 6: day(7), 7: day(0)}
    market = {i: "KONEX" if i == 7 else "KOSPI" if i % 2 else "KOSDAQ" for i in listed}
    master = spark.createDataFrame([(i, f"{i:06}", market[i], "COMMON", listed[i]) for i in listed], MASTER + ", listing_date date")
    is_open = {n: n % 7 not in (2, 3) for n in range(1, 36)}
    days = [(1, n, day(n), not is_open[n] if n == 8 else is_open[n], 0) for n in is_open]
    days += [(2, 8, day(8), is_open[8], 0), (3, 8, day(8), None, 1)]
    has = {(i, n) for i in listed for n in range(0, 31) if i not in (4, 7) and draw.random() < 0.6 and n not in (15, 16)} | {(1, 30)}
    bars = [bar(n, i, at(n), n, f"{i:06}", market=market[i]) for i, n in has]
    bars += bars[::3] + [bar(90, 0, at(1), 34, "000001", errors=1), bar(91, 0, at(1), 34, "999999"), bar(92, 0, at(1), 5, "000007")]
    frame = coverage.bar_days(spark.createDataFrame(bars, BARS), master)
    sessions = coverage.numbered_sessions(spark.createDataFrame(
        days, "response_id long, position int, trade_date date, is_open boolean, error_count int"), day(30))
    found = {tuple(r) for r in coverage.price_gap_ranges(frame, master, sessions).collect()}
    opened, wanted = [n for n in is_open if is_open[n] and n <= 30], set()
    for i in listed:
        first = listed[i] or min((day(n) for j, n in has if i == j), default=day(0))
        run = []
        for n in [*opened, None]:
            missing = n is not None and day(n) >= first and (i, n) not in has
            if missing:
                run.append(n)
            elif run:
                silent = sum(not any((j, m) in has for j in listed if market[j] == market[i]) for m in run)
                wanted.add((i, day(run[0]), day(run[-1]), len(run), silent, run[-1] == opened[-1]))
                run = []
    assert found == wanted and len(wanted) > 10
    assert coverage.price_gap_ranges(frame.limit(0), master, sessions.limit(0)).count() == 0


def test_builds_that_later_deliveries_changed(spark):
    master = spark.createDataFrame([(1, "000001", "KOSPI", "COMMON"), (2, "000002", "KOSPI", "COMMON")], MASTER)
    runs = [(n, "ingest_daily_price_raw", day(n), " success ", at(n, 20)) for n in range(1, 7)]
    runs += [(9, "ingest_daily_price_raw", day(1), "FAILED", at(9)), (10, "other", day(7), "SUCCESS", at(7)), (11, "ingest_daily_price_raw", None, "SUCCESS", at(7))]
    built = coverage.built_dates(spark.createDataFrame(runs, "ingest_run_id long, job_name string, target_date date, status string, started_at timestamp"))
    rows = [bar(1, 0, at(1, 20), 1, "000001"), bar(5, 0, at(3), 1, "000001"),              # sent again unchanged
            bar(2, 0, at(2), 2, "000001"), bar(6, 0, at(4), 2, "000001", 6.0), bar(6, 1, at(4), 2, "000002"),  # changed, new
            bar(3, 0, at(3), 3, "000001"), bar(7, 0, at(5), 3, "000001", 6.0), bar(8, 0, at(6), 3, "000001"),  # changed back
            bar(4, 0, at(4), 4, "000001"), bar(9, 0, at(9), 4, "000001", 6.0, ok=False), bar(10, 0, at(9), 7, "000001")]
    event = lambda n, created, ratio=2, kind="SPLIT": (1, kind, None, day(n), None, ratio and Decimal(ratio), created)
    events = [event(5, at(5, 21)), event(5, at(5, 21)), event(5, at(5, 20)), event(4, at(9), -1), event(4, at(9), None), event(4, at(9), 2, "DIVIDEND")]
    ready = spark.createDataFrame([(day(2), True), (day(5), False)], "trade_date date, research_ready boolean")
    found = coverage.stale_build_dates(spark.createDataFrame(rows + rows[3:5], BARS), master, spark.createDataFrame(events, EVENTS), built, ready)
    assert {tuple(r) for r in found.collect()} == {(day(2), at(2, 20), 1, 1, 0, True), (day(5), at(5, 20), 0, 0, 2, False)}


def test_corrected_disclosures_are_one_action(spark):
    def row(response, symbol, kind, announced, ex, effective=None, ratio=None, cash=None, errors=0):
        dated = [None if n is None else day(n) for n in (announced, ex, effective)]
        return (day(response), response, 0, symbol, kind, *dated, ratio, cash, errors)

    rows = [row(1, "a", "액면분할", 1, 5, ratio=2.0), row(2, "a", " split", 1, 6, ratio=2.0), row(3, "a", "SPLIT", 1, 5, ratio=2.0),  # old one again
            row(4, "a", "SPLIT", None, 5), row(5, "a", "SPLIT", None, 6), row(6, "a", "SPLIT", None, 6),  # two without announcement
            row(7, "b", "DIVIDEND", 2, None, cash=1.00004), row(8, "b", "DIVIDEND", 2, None, cash=1.00001),
            row(9, "b", " ", 2, None), row(9, "x", "SPLIT", 2, None), row(9, "b", "SPLIT", 2, None, errors=1)]
    frame = spark.createDataFrame(rows, "requested_date date, response_id long, position int, symbol string, event_type string, announce_date date, "
                                        "ex_date date, effective_date date, ratio_value double, cash_value double, error_count int")
    preferred = spark.createDataFrame([("a", 1), ("b", 2)], "symbol string, instrument_id long")
    assert {tuple(r) for r in actions.consolidate_corporate_actions(frame, preferred).collect()} == {
        (1, "SPLIT", day(1), day(6), None, Decimal(2), None, 2, 3, day(2)), (1, "SPLIT", None, day(5), None, None, None, 1, 1, None),
        (1, "SPLIT", None, day(6), None, None, None, 1, 2, None), (2, "DIVIDEND_CASH", day(2), None, None, None, Decimal(1), 1, 2, None)}


def _series(draw, instruments, days, chance=0.85):
    return {i: {n: draw.choice([0.0] + [float(draw.randint(80, 120)) for _ in range(20)]) for n in range(days) if draw.random() < chance}
            for i in instruments}


def _frame(spark, series):
    return spark.createDataFrame([(i, day(n), no, close) for i, closes in series.items() for no, (n, close) in enumerate(closes.items(), 1)], SERIES)


def _moves(closes, index):
    """Changes of both between neighbouring rows, where all four values are there and none is 0."""
    rows = list(closes)
    return {b: (closes[b] / closes[a] - 1, index[b] / index[a] - 1) for a, b in zip(rows, rows[1:])
            if closes[a] and closes[b] and index.get(a) and index.get(b)}


def test_event_study(spark):
    draw = random.Random(2)
    series = _series(draw, range(1, 6), 50)
    index = {n: float(draw.randint(900, 1100)) for n in range(50) if n % 9}
    events = [(i, kind, *(None if draw.random() < 0.3 else day(draw.randint(-3, 53)) for _ in range(3)), None, None)
              for i in range(1, 7) for kind in ("SPLIT", "STOCK_SPLIT", "배당", "DIVIDEND") for _ in range(2)]
    first = min(series[1])
    events += [events[0], (1, "SPLIT", day(first), day(max(series[1])), None, None, None)]
    benchmark = spark.createDataFrame([(day(n), c) for n, c in index.items()], "trade_date date, close double")
    found = {tuple(r)[:3]: r for r in studies.corporate_action_event_study(_frame(spark, series), spark.createDataFrame(events, EVENTS), benchmark).collect()}
    kinds = {"SPLIT": "SPLIT", "STOCK_SPLIT": "SPLIT", "DIVIDEND": "DIVIDEND_CASH"}
    anchors = {(i, kinds.get(kind), name, on) for i, kind, announced, ex, effective, _, _ in events if i in series and kind in kinds
               for name, on in (("announce", announced), ("ex", ex or effective)) if on}
    sums = {}
    for i, kind, name, on in anchors:
        rows, moves = list(series[i]), _moves(series[i], index)
        if day(rows[0]) <= on <= day(rows[-1]):
            zero = next(no for no, n in enumerate(rows) if day(n) >= on)
            for k in range(-10, 11):
                if 0 <= zero + k < len(rows) and rows[zero + k] in moves:
                    own, bench = moves[rows[zero + k]]
                    sums.setdefault((kind, name, k), []).append(own - bench)
    assert {key for key in found if key[0] in kinds.values()} == set(sums) and len(sums) > 50
    for (kind, name, k), values in sums.items():
        row = found[kind, name, k]
        total = sum(statistics.fmean(v) for (a, b, n), v in sums.items() if (a, b) == (kind, name) and n <= k)
        assert row.events == len(values) and close_to(row.mean_excess, statistics.fmean(values)) and close_to(row.cum_excess, total)
        assert close_to(row.sd_excess, statistics.stdev(values) if len(values) > 1 else None)


def test_tracking_error(spark):
    draw = random.Random(5)
    series = _series(draw, range(1, 5), 400, 0.3) | {5: {1: 90.0, 2: 99.0}, 6: {3: 90.0, 4: 99.0, 5: 80.0}}
    codes = {"A": {n: float(draw.randint(900, 1100)) for n in range(400)} | {3: 100.0, 4: 100.0, 5: 100.0}, "B": {n: 7.0 + n for n in range(400)}}
    rows = [(response, day(n), code, " Big " if code == "A" else name, close if response else 1.0)
            for code, closes in codes.items() for n, close in closes.items() for response in (0, 1) for name in ("BIG", "small")]
    index = spark.createDataFrame(rows, "response_id long, trade_date date, index_code string, index_name string, close double")
    names = {1: "big", 2: "SMALL ", 3: None, 4: "none", 5: "big", 6: "big"}
    etfs = spark.createDataFrame([(i, name, "NORMAL", None) for i, name in names.items()],
                                 "instrument_id long, underlying_index string, leverage_type string, expense_ratio decimal(10,4)")
    found = {(r.instrument_id, r.year): r for r in studies.etf_tracking_error(_frame(spark, series), etfs, index).collect()}
    wanted = {}
    for i, code in ((1, "A"), (2, "B"), (5, "A"), (6, "A")):
        for n, pair in _moves(series[i], codes[code]).items():
            wanted.setdefault((i, day(n).year), []).append(pair)
    assert set(found) == set(wanted) and len(wanted) == 6
    for key, pairs in wanted.items():
        own, bench = np.array(pairs).T
        row = found[key]
        assert row.days == len(pairs) and close_to(row.tracking_difference, np.prod(1 + own) - np.prod(1 + bench))
        assert close_to(row.tracking_error, (own - bench).std(ddof=1) if len(own) > 1 else None)
        assert close_to(row.beta, np.polyfit(bench, own, 1)[0] if len(set(bench)) > 1 else None)


def test_forecasts_use_only_what_was_known(spark):
    draw = random.Random(7)
    series = {i: {n: float(draw.randint(80, 120)) for n in range(130) if draw.random() < 0.95} for i in range(1, 9)}
    rows = {(n, i): [draw.choice([0.1, 0.2, draw.random()]) for _ in forecast.INPUTS] for i in series for n in series[i] if draw.random() < 0.9}
    odd = next(iter(rows))
    frame = spark.createDataFrame([(day(n), i, *(values if (n, i) != odd else [None, *values[1:]])) for (n, i), values in rows.items()],
                                  "snapshot_date date, instrument_id long, " + ", ".join(f"{name} double" for name in forecast.INPUTS))
    del rows[odd]
    found = {(r.snapshot_date, r.instrument_id): r for r in forecast.walk_forward_forecast(frame, _frame(spark, series)).collect()}
    places, later = {}, {}
    for n, i in rows:
        same = [values for (m, _), values in rows.items() if m == n]
        places[n, i] = [(sum(v[k] < x for v in same) + (sum(v[k] == x for v in same) + 1) / 2 - 0.5) / len(same) - 0.5 for k, x in enumerate(rows[n, i])]
        days = list(series[i])
        if days.index(n) + 20 < len(days):
            known = days[days.index(n) + 20]
            later[n, i] = series[i][known] / series[i][n] - 1, day(known)
    wanted = 0
    for month in {day(n).replace(day=1) for n, _ in rows}:
        train = [key for key in later if later[key][1] < month]
        if train:
            x, y = np.array([places[key] for key in train]), np.array([later[key][0] for key in train])
            centred = x - x.mean(0)
            weights = np.linalg.solve(centred.T @ centred + np.eye(5), centred.T @ (y - y.mean()))
            for n, i in rows:
                if day(n).replace(day=1) == month:
                    row, wanted = found[day(n), i], wanted + 1
                    assert row.trained_on == len(train) and close_to(row.outcome, later.get((n, i), [None])[0])
                    assert abs(row.forecast - (y.mean() + (np.array(places[n, i]) - x.mean(0)) @ weights)) < 1e-9
    assert len(found) == wanted > 300


@pytest.mark.parametrize("block", [4, 512])
def test_peers_are_the_best_of_all_pairs(spark, block):
    draw = random.Random(11)
    series = _series(draw, range(1, 15), 90)
    series[20] = {n: 50.0 for n in range(90)}                                  # never varies
    series[21] = {n: 50.0 + (n == 3) for n in range(90)}                       # hardly ever
    series[22], series[23] = dict(series[1]), {n: 3 * c for n, c in series[1].items()}  # as good as the same
    series[24] = {n: 50.0 + n % 7 for n in range(40)}                          # too short
    found = {(r.instrument_id, r.peer_rank): r for r in peers.correlated_peers(_frame(spark, series), 5, 55, block).collect()}
    moves = {i: {n: own for n, (own, _) in _moves(closes, dict.fromkeys(closes, 1.0)).items()} for i, closes in series.items()}
    wanted = {}
    for i in series:
        ranked = []
        for j in series:
            both = sorted(set(moves[i]) & set(moves[j]))
            one, other = [moves[i][n] for n in both], [moves[j][n] for n in both]
            if i != j and len(both) >= 55 and len(set(one)) > 1 and len(set(other)) > 1:
                ranked.append((-round(statistics.correlation(one, other), 10) + 0.0, j, len(both)))
        wanted |= {(i, rank): row for rank, row in enumerate(sorted(ranked)[:5], 1)}
    assert set(found) == set(wanted) and len(wanted) > 60
    for key, (negative, peer, days) in wanted.items():
        assert found[key].peer_id == peer and found[key].shared_days == days and abs(found[key].correlation + negative) < 1e-9


def test_more_instruments_are_not_sent_more_often():
    assert peers.block_count(4_000) == peers.block_count(40_000) == peers.block_count(240_000)


def test_peers_found_part_by_part_are_those_of_all_at_once(spark, monkeypatch):
    series = _frame(spark, _series(random.Random(5), range(1, 15), 90))
    at_once = sorted(peers.correlated_peers(series, 5, 55).select("instrument_id", "peer_rank", "peer_id").collect())
    monkeypatch.setattr(peers, "AT_ONCE", 3)
    assert sorted(peers.correlated_peers(series, 5, 55).select("instrument_id", "peer_rank", "peer_id").collect()) == at_once
