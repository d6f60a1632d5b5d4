"""Mines hard negatives: vectors of another label that are nearly as like an anchor as its nearest of the same label.

Every vector is stored with its angles to a few reference directions. An anchor's own angles then bound its angle to
a vector from below and above (the triangle inequality), and norms turn that into bounds of their inner product.
Vectors are looked at in windows of neighbours, and only windows whose bounds overlap the scores that an anchor asks
for are scored. Scores are inner products of integers and exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from eodlake.llm.storage import materialize
from eodlake.session import new_work_folder

SCALE = 256
DIRECTIONS = 16
#: Anchors that meet all vectors in one pass. Their vectors and results are all that the driver holds.
ANCHORS = 16_384
WINDOW_ROWS = 256
#: Angles are kept as 32-bit floats; so much room is left for their rounding.
ROOM = 1e-5
WAITING = 1 << 20
LEAST, MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max
FOUND_SCHEMA = "anchor_id long, part int, vec_id long, score long"
RESULT_SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _angles(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Angle of every vector to every direction; vectors of length zero count as orthogonal."""
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True) * np.linalg.norm(directions, axis=1)
    products = vectors.astype(float) @ directions.T.astype(float)
    return np.arccos(np.clip(products / np.where(lengths > 0, lengths, 1), -1, 1))


def score_bounds(anchor_angles: np.ndarray, anchor_norms: np.ndarray, angles: np.ndarray,
                 norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest possible inner product of each anchor with any vector of a window."""
    low, high = angles.min(axis=0) - ROOM, angles.max(axis=0) + ROOM
    nearest = np.maximum(np.maximum(anchor_angles - high, low - anchor_angles), 0).max(axis=1)
    farthest = np.minimum(np.minimum(anchor_angles + high, 2 * np.pi - anchor_angles - low), np.pi).min(axis=1)
    most, least = np.cos(nearest), np.cos(np.maximum(farthest, nearest))
    short, long = norms.min(), norms.max()
    room = 1 + ROOM * anchor_norms * long
    return (anchor_norms * least * np.where(least < 0, long, short) - room,
            anchor_norms * most * np.where(most < 0, short, long) + room)


class Best:
    """The rows of the highest scores of every group, ties by smaller id."""

    def __init__(self, groups: int, size: int) -> None:
        self.size = size
        self.floor = np.full(groups, LEAST)  # a row below it can't get in
        self.rows = [np.zeros((3, 0), np.int64)]
        self.waiting = 0

    def add(self, group: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        self.rows.append(np.stack([group, ids, score]))
        self.waiting += len(group)
        if self.waiting > WAITING or len(self.rows) > 64:
            self.settle()

    def settle(self) -> np.ndarray:
        """Group, id and score of the best rows so far."""
        group, ids, score = np.concatenate(self.rows, axis=1)
        order = np.lexsort([ids, -score, group])
        group = group[order]
        first = np.flatnonzero(np.append(True, group[1:] != group[:-1])[:len(group)])
        rank = np.arange(len(group)) - np.repeat(first, np.diff(np.append(first, len(group))))
        last = rank == self.size - 1
        self.floor[group[last]] = score[order][last]
        kept = order[rank < self.size]
        self.rows = [np.concatenate(self.rows, axis=1)[:, kept]]
        self.waiting = 0
        return self.rows[0]


class Anchors:
    """A block of anchors and the scores that each part of them asks for: one part, or one a positive."""

    def __init__(self, rows: list, lowest: np.ndarray, highest: np.ndarray, same_label: bool, size: int) -> None:
        self.ids = np.array([row["vec_id"] for row in rows], np.int64)
        self.labels = np.array([row["label"] for row in rows], np.int64)
        self.vectors = np.array([row["vector"] for row in rows], np.int64)
        self.angles = np.array([row["angles"] for row in rows], float)
        self.norms = np.linalg.norm(self.vectors, axis=1)
        self.lowest, self.highest, self.same_label, self.size = lowest, highest, same_label, size

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best rows of a task for every part of every anchor."""
        parts = self.lowest.shape[1]
        best = Best(len(self.ids) * parts, self.size)
        for batch in batches:
            for start in range(0, batch.num_rows, WINDOW_ROWS):
                self._score(batch.slice(start, WINDOW_ROWS), best)
        group, ids, score = best.settle()
        yield pa.RecordBatch.from_arrays(
            [pa.array(self.ids[group // parts]), pa.array((group % parts).astype(np.int32)), pa.array(ids), pa.array(score)],
            ["anchor_id", "part", "vec_id", "score"])

    def _score(self, window: pa.RecordBatch, best: Best) -> None:
        parts = self.lowest.shape[1]
        ids, labels, vectors = window["vec_id"].to_numpy(), window["label"].to_numpy(), _matrix(window["vector"])
        norms = np.linalg.norm(vectors, axis=1)
        least, most = score_bounds(self.angles, self.norms, _matrix(window["angles"]), norms)
        asked = np.maximum(self.lowest, best.floor.reshape(-1, parts)).min(axis=1)
        overlap = np.flatnonzero((most >= asked) & (least <= self.highest.max(axis=1)))
        if not len(overlap):
            return
        # Partial sums are at most the product of the norms, so the narrowest type that holds that is exact.
        largest = norms.max() * self.norms.max()
        if largest >= 2**63:
            raise OverflowError("vectors are so long that their inner products don't fit a long")
        kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
        scores = self.vectors[overlap].astype(kind) @ vectors.T.astype(kind)
        fits = scores >= asked[overlap, None].astype(kind)
        fits &= (self.labels[overlap, None] == labels) == self.same_label
        anchor, row = np.nonzero(fits)
        score = scores[anchor, row].astype(np.int64)
        anchor = overlap[anchor]
        other = ids[row] != self.ids[anchor]
        for part in range(parts):
            group = anchor * parts + part
            chosen = other & (score >= self.lowest[anchor, part]) & (score <= self.highest[anchor, part]) & (score >= best.floor[group])
            if chosen.any():
                best.add(group[chosen], ids[row[chosen]], score[chosen])


def _first(found: DataFrame, size: int) -> DataFrame:
    """The best rows of all tasks together, numbered from 1."""
    order = Window.partitionBy("anchor_id", "part").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def _prepared(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """Valid vectors as integers, with their angles to the reference directions; neighbours stand together."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = vectors.select("vec_id", F.col("label").cast("long").alias("label"), F.col("vector").cast("array<double>").alias("vector"),
                           F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    whole = F.transform("vector", lambda x: F.floor(x * SCALE))
    one = valid.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select(
        "vec_id", "row.label", F.col("row.vector").alias("vector"), "row.is_anchor")
    one = materialize(one.withColumn("vector", whole))
    sizes = one.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if sizes[0] != sizes[1]:
        raise ValueError(f"vectors have {sizes[0]} to {sizes[1]} components, not the same number")
    chosen = one.select("vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(DIRECTIONS).collect()
    directions = np.array([row["vector"] for row in chosen], np.int64).reshape(len(chosen), sizes[0] or 0)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            angles = _angles(_matrix(batch["vector"]), directions) if batch.num_rows else np.zeros((0, 1))
            starts = pa.array(np.arange(len(angles) + 1, dtype=np.int32) * angles.shape[1])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(starts, pa.array(angles.ravel().astype(np.float32))),
                 pa.array(angles.argmin(axis=1).astype(np.int32)), pa.array(angles.min(axis=1))],
                [*batch.schema.names, "angles", "nearest", "angle"])

    placed = one.mapInArrow(task, "vec_id long, label long, vector array<long>, is_anchor boolean, angles array<float>, "
                                  "nearest int, angle double")
    return materialize(placed.sortWithinPartitions("nearest", "angle").drop("nearest", "angle"))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, share: int = 80) -> DataFrame:
    """For each anchor and each of its positives, the first negatives that score `share` to 100 % of the positive's score.

    vectors has the columns vec_id, label and vector; components times 256 are rounded down. A score is the inner
    product with the anchor. An anchor's positives are its first other rows of the same label, its negatives have
    another label; higher scores come first, then smaller ids. Returns anchor_id, positive_id, rank (from 1),
    negative_id and both scores.

    Rows without id or label, or with a vector that is null or has null or non-finite components, take no part. Rows
    with the same vec_id count once, as the one of the least label and vector. Vectors of different lengths and
    scores that don't fit a long are errors. Anchors without positives, or positives without such negatives, give no rows.
    """
    spark = vectors.sparkSession
    rows = _prepared(vectors, is_anchor)
    folder = new_work_folder(spark, "negatives")
    spark.createDataFrame([], RESULT_SCHEMA).write.parquet(folder)
    last = None
    while True:
        waiting = rows.where("is_anchor") if last is None else rows.where(F.col("is_anchor") & (F.col("vec_id") > last))
        block = waiting.drop("is_anchor").orderBy("vec_id").limit(ANCHORS).collect()
        if not block:
            return spark.read.schema(RESULT_SCHEMA).parquet(folder)
        last = block[-1]["vec_id"]
        _mined(rows.drop("is_anchor"), block, positives, negatives, share).write.mode("append").parquet(folder)


def _mined(rows: DataFrame, block: list, positives: int, negatives: int, share: int) -> DataFrame:
    """Hard negatives of one block of anchors, in two passes over the rows."""
    spark = rows.sparkSession
    nearest = Anchors(block, np.full((len(block), 1), LEAST), np.full((len(block), 1), MOST), same_label=True, size=positives)
    found = _first(rows.mapInArrow(nearest.search, FOUND_SCHEMA), positives).select(
        "anchor_id", (F.col("rank") - 1).alias("part"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).collect()
    lowest = np.full((len(block), positives), MOST)  # no score fits where an anchor has fewer positives
    highest = np.full((len(block), positives), LEAST)
    place = {row["vec_id"]: at for at, row in enumerate(block)}
    for row in found:
        at = place[row["anchor_id"]], row["part"]
        lowest[at], highest[at] = -(-share * row["positive_score"] // 100), row["positive_score"]
    near = Anchors(block, lowest, highest, same_label=False, size=negatives)
    known = spark.createDataFrame(found, "anchor_id long, part int, positive_id long, positive_score long")
    return _first(rows.mapInArrow(near.search, FOUND_SCHEMA), negatives).join(known, ["anchor_id", "part"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
