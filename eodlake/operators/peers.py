"""Instruments whose daily returns move together."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eodlake.operators.features import return_n

PEERS = 10
SHARED_DAYS = 60
#: Instruments compared with as many others in one task, at most, and at once.
BLOCK = 16_384
AT_ONCE = 1024
#: So many blocks share the work however many instruments there are, so that what is sent grows just as they do.
BLOCKS = 16


def _matrix(rows: pd.DataFrame, days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Returns by instrument and day (0 where there is none), and where there is one."""
    returns, known = np.zeros((len(rows), len(days))), np.zeros((len(rows), len(days)))
    for at, (on, values) in enumerate(zip(rows["days"], rows["returns"])):
        places = np.searchsorted(days, on)
        returns[at, places], known[at, places] = values, 1.0
    return returns, known


def correlations(x: np.ndarray, in_x: np.ndarray, y: np.ndarray, in_y: np.ndarray, least_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Correlation of each row of x with each of y over the days that both have, and their number.

    Pairs with fewer days than least_days, or in which one side never varies on them, are NaN.
    """
    def centred(rows, known):  # a shift changes no correlation, and small sums are exact
        return (rows - rows.sum(1, keepdims=True) / np.maximum(known.sum(1, keepdims=True), 1)) * known

    a, b = centred(x, in_x), centred(y, in_y)
    shared = in_x @ in_y.T
    count = np.maximum(shared, 1)
    sum_a, sum_b, square_a, square_b = a @ in_y.T, in_x @ b.T, (a * a) @ in_y.T, in_x @ (b * b).T
    var_a, var_b = square_a - sum_a**2 / count, square_b - sum_b**2 / count
    with np.errstate(divide="ignore", invalid="ignore"):
        found = (a @ b.T - sum_a * sum_b / count) / np.sqrt(var_a * var_b)
    found[shared < least_days] = np.nan
    # Next to nothing may be rounding, so these few are computed from their own days.
    unsure = (shared >= least_days) & ((var_a <= 1e-8 * square_a) | (var_b <= 1e-8 * square_b))
    for i, j in zip(*np.nonzero(unsure)):
        both = (in_x[i] * in_y[j]).astype(bool)
        one, other = x[i, both], y[j, both]
        varies = one.min() < one.max() and other.min() < other.max()
        found[i, j] = np.corrcoef(one, other)[0, 1] if varies else np.nan
    return found, shared


def _best(own: np.ndarray, others: np.ndarray, found: np.ndarray, shared: np.ndarray, peers: int) -> pd.DataFrame:
    """The best few of the others for each of the own instruments; others are in ascending order, which decides ties."""
    key = np.where(np.isnan(found), np.inf, -np.round(found, 10))
    last = min(peers, len(others)) - 1
    limit = np.partition(key, last, axis=1)[:, last:last + 1]
    better, equal = key < limit, key == limit
    row, column = np.nonzero(np.isfinite(key) & (better | (equal & (equal.cumsum(1) <= last + 1 - better.sum(1, keepdims=True)))))
    return pd.DataFrame({"instrument_id": own[row], "peer_id": others[column], "correlation": found[row, column],
                         "shared_days": shared[row, column].astype(np.int64)})


def _best_of_all(parts: list[pd.DataFrame], peers: int) -> pd.DataFrame:
    """The best few peers of each instrument among those that the parts found."""
    rows = pd.concat(parts, ignore_index=True)
    order = np.lexsort((rows["peer_id"], -rows["correlation"].round(10), rows["instrument_id"]))
    return rows.iloc[order].groupby("instrument_id", sort=False).head(peers)


def block_count(instruments: int, block: int = BLOCK) -> int:
    """Blocks into which instruments are dealt. Each instrument is sent once for every block."""
    return max(1 + instruments // block, min(BLOCKS, 1 + instruments // 128))


def correlated_peers(series: DataFrame, peers: int = PEERS, least_days: int = SHARED_DAYS, block: int = BLOCK) -> DataFrame:
    """The instruments that correlate most with each, by daily returns of the adjusted close on shared dates.

    Every pair counts, so instruments are dealt into blocks and each pair of blocks is one task: matrix products of some
    rows at a time, of which only the best of each instrument leave it. The best of all are among the best of the blocks.
    """
    returns = series.select("instrument_id", "trade_date", F.when(F.col("adj_close") != 0, return_n(1)).alias("ret")).where("ret is not null")
    vectors = (returns.groupBy("instrument_id").agg(F.sort_array(F.collect_list(F.struct(F.unix_date("trade_date").alias("day"), "ret"))).alias("_rows"))
               .select("instrument_id", F.col("_rows.day").alias("days"), F.col("_rows.ret").alias("returns")))
    blocks = block_count(series.select("instrument_id").distinct().count(), block)
    own, other = F.pmod(F.xxhash64("instrument_id"), F.lit(blocks)).cast("int"), F.col("_other")
    dealt = (vectors.withColumn("_block", own).withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
             .withColumn("_low", F.least("_block", other)).withColumn("_high", F.greatest("_block", other)).drop("_other"))

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        low, high = key
        rows = rows.sort_values("instrument_id")
        days = np.unique(np.concatenate(rows["days"].to_list()))

        def parts(block: int) -> list[tuple]:
            own = rows[rows["_block"] == block]
            return [(part["instrument_id"].to_numpy(), *_matrix(part, days))
                    for part in (own[start:start + AT_ONCE] for start in range(0, len(own), AT_ONCE))]

        first = parts(low)
        second = first if low == high else parts(high)
        best = []
        for i, (ids, *x) in enumerate(first):
            for j, (other_ids, *y) in enumerate(second):
                if low == high and j < i:
                    continue
                found, shared = correlations(*x, *y, least_days)
                if low == high and i == j:
                    found = np.triu(found, 1) + np.triu(found, 1).T  # the same from both sides
                    np.fill_diagonal(found, np.nan)
                else:
                    best.append(_best(other_ids, ids, found.T, shared.T, peers))
                best.append(_best(ids, other_ids, found, shared, peers))
        return _best_of_all(best, peers) if best else pd.DataFrame()

    pairs = blocks * (blocks + 1) // 2
    best = dealt.repartition(pairs, "_low", "_high").groupBy("_low", "_high").applyInPandas(
        compare, "instrument_id long, peer_id long, correlation double, shared_days long")
    rank = F.row_number().over(Window.partitionBy("instrument_id").orderBy(F.round("correlation", 10).desc(), "peer_id"))
    return (best.withColumn("peer_rank", rank).where(F.col("peer_rank") <= peers)
            .select("instrument_id", "peer_rank", "peer_id", "correlation", "shared_days"))
