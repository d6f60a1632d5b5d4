"""Lightly edited copies: texts that share samples of their embeddings, confirmed by edit distance.

Each text has keys that join the least samples of a few bands. Texts that share a key are candidates. In a small
group all are compared; in a large one each is compared with one representative, and a join on rare character runs
finds the links that this leaves open.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from eodlake.llm.components import connected
from eodlake.llm.edit_fingerprints import BANDS, least_samples
from eodlake.llm.storage import materialize
from eodlake.llm.texts import blocks, mix

#: Bands of a key, counted from its first; every band begins one key.
JOINED = (0, 1, 5, 14)
#: In larger groups, members are compared with one representative.
SMALL_GROUP = 8
#: Characters of a run. An edit changes at most as many runs.
RUN = 6
MOST_COUNTER_BITS = 22


def edited_copies(docs: DataFrame, percent: int = 5) -> DataFrame:
    """Groups texts that edits of at most percent in 100 characters (of the longer text) turn into each other.

    Returns one row per row of docs: doc_id, n_chars, component_id (smallest doc_id that links reach) and kept
    (doc_id = component_id). Null and empty texts link with nothing. Rows that share a doc_id count as one
    document. A row without doc_id is kept and has no component. Other columns are ignored.
    """
    if not 0 <= percent < 100 // RUN:
        raise ValueError(f"percent must be at least 0 and under {100 // RUN}: {percent}")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = materialize(texts.mapInArrow(_keys, "doc_id long, n_chars long, digest binary, keys array<long>"))
    heads = materialize(signed.where("n_chars > 0 and doc_id is not null").groupBy("digest").agg(
        F.min("doc_id").alias("head"), F.first("n_chars").alias("n"), F.first("keys").alias("keys")))
    bodies = texts.select("doc_id", "text", F.unhex(F.md5(F.col("text").cast("binary"))).alias("digest")).join(
        heads.select("digest", F.col("head").alias("doc_id")), ["digest", "doc_id"]).dropDuplicates(
        ["digest", "doc_id"]).select(F.col("doc_id").alias("head"), "text")
    members = heads.select("head", "n", F.explode("keys").alias("key"))
    shared = materialize(members.join(members.groupBy("key").agg(F.count("*").alias("size")).where("size > 1"), "key"))
    a = F.struct("head", "n").alias("a")
    small = shared.where(F.col("size") <= SMALL_GROUP)
    pairs = small.select("key", a).join(small.select("key", F.struct("head", "n").alias("b")), "key").where("a.head < b.head")
    large = shared.where(F.col("size") > SMALL_GROUP)
    # The text that meets most others represents a group.
    representatives = large.join(shared.groupBy("head").agg(F.sum("size").alias("met")), "head").groupBy("key").agg(
        F.max_by(F.struct("head", "n"), F.struct("met", "head")).alias("b"))
    pairs = pairs.select("a", "b").unionByName(
        large.select("key", a).join(representatives, "key").where("a.head != b.head").select("a", "b"))
    links = materialize(_confirmed(pairs, bodies, percent))
    component = connected(links)
    more = _links_between(large, component, bodies, percent)
    if more is not None:
        component = connected(links.unionByName(more))
    classes = heads.select("digest", "head").join(component, F.col("head") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "head").alias("found"))
    # An empty text shares its digest with no head.
    return signed.select("doc_id", "n_chars", "digest").join(classes, "digest", "left").select(
        "doc_id", "n_chars", F.when(F.col("doc_id").isNotNull(), F.coalesce("found", "doc_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def _confirmed(pairs: DataFrame, bodies: DataFrame, percent: int) -> DataFrame:
    """Those pairs of heads and lengths whose texts are within the distance."""
    near = F.abs(F.col("a.n") - F.col("b.n")) * 100 <= F.greatest("a.n", "b.n") * percent
    ids = pairs.where(near).select(F.least("a.head", "b.head").alias("a"), F.greatest("a.head", "b.head").alias("b")).distinct()
    left, right = (bodies.select(F.col("head").alias(side), F.col("text").alias(f"text_{side}")) for side in "ab")
    return ids.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(
        lambda batches: _near(batches, percent), "a long, b long")


def _links_between(large: DataFrame, component: DataFrame, bodies: DataFrame, percent: int) -> DataFrame | None:
    """Links between members of a large group that lie in different components.

    k edits change at most k * RUN of a text's distinct runs. So if the runs of all texts are in one common order,
    two such texts share one of their first k * RUN + 1. Frequent runs come last, which keeps the join small.
    """
    placed = large.select("key", "head", "n").join(component, F.col("head") == F.col("node"), "left").select(
        "key", "head", "n", F.coalesce("component", "head").alias("component"))
    mixed = placed.groupBy("key", "component").agg(F.count("*").alias("size")).groupBy("key").agg(
        F.max_by("component", F.struct("size", "component")).alias("main"), F.count("*").alias("parts")).where("parts > 1")
    # Of two components in a group, at least one isn't the largest: its members look for the others.
    seekers = placed.join(mixed, "key").groupBy("head", "n", "component").agg(
        F.max(F.col("component") != F.col("main")).alias("seeks"))
    opened = materialize(seekers.join(bodies, "head"))
    count = opened.count()
    if not count:
        return None
    bits = min(MOST_COUNTER_BITS, 8 + count.bit_length())
    summed = opened.select("text").mapInArrow(lambda batches: _counted(batches, bits), "slot int, n long").groupBy(
        "slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << bits, np.int64)
    counts[summed["slot"].to_numpy()] = summed["n"].to_numpy()
    early = materialize(opened.mapInArrow(
        lambda batches: _early(batches, percent, counts), "head long, n long, component long, seeks boolean, run long, poor boolean"))
    a, b = (F.struct("head", "n", "component", "poor").alias(side) for side in "ab")
    pairs = early.where("seeks").select("run", a).join(early.select("run", b), "run").where(
        (F.col("a.component") != F.col("b.component")) & ((F.col("run") != 0) | F.col("a.poor") | F.col("b.poor"))
    ).select(*(F.struct(f"{side}.head", f"{side}.n").alias(side) for side in "ab"))
    return materialize(_confirmed(pairs, bodies, percent))


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def runs(text: str) -> np.ndarray:
    """Hashes of the distinct runs of RUN characters, in order."""
    points = _points(text).astype(np.uint64)
    total = np.zeros(max(0, len(points) - RUN + 1), np.uint64)
    for place in range(RUN):
        total = total * np.uint64(0x9E3779B97F4A7C15) + points[place:place + len(total)] + np.uint64(1)
    return np.unique(mix(total))


def within(a: str, b: str, most: int) -> bool:
    """Whether at most so many inserted, deleted or replaced characters turn a into b.

    Bits of long integers hold a column of the distance table as steps up and down.
    """
    if abs(len(a) - len(b)) > most:
        return False
    left, right = _points(a), _points(b)
    short = min(len(left), len(right))
    unlike = np.flatnonzero(left[:short] != right[:short])
    start = int(unlike[0]) if len(unlike) else short
    unlike = np.flatnonzero(left[len(left) - short + start:][::-1] != right[len(right) - short + start:][::-1])
    end = int(unlike[0]) if len(unlike) else short - start
    left, right = left[start:len(left) - end], right[start:len(right) - end]
    if not len(left) or not len(right):
        return max(len(left), len(right)) <= most
    places = {int(c): int.from_bytes(np.packbits(left == c, bitorder="little").tobytes(), "little") for c in np.unique(left)}
    full, top = (1 << len(left)) - 1, 1 << len(left) - 1
    up, down, distance = full, 0, len(left)
    for read, c in enumerate(right.tolist(), 1):
        equal = places.get(c, 0)
        across = (((equal & up) + up) ^ up) | equal
        rise, fall = down | (full & ~(across | up)), up & across
        distance += bool(rise & top) - bool(fall & top)
        if distance - (len(right) - read) > most:
            return False
        rise, fall = (rise << 1 | 1) & full, fall << 1 & full
        equal |= down
        up, down = fall | (full & ~(equal | rise)), rise & equal
    return distance <= most


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, max_bytes=1_000_000):
        texts = [text or "" for text in batch["text"].to_pylist()]
        samples = least_samples(texts)
        keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), samples.shape)
        for step in JOINED:
            keys = mix(keys + np.roll(samples, -step, axis=1))
        yield pa.RecordBatch.from_arrays([
            batch["doc_id"], pa.array([len(text) for text in texts], pa.int64()),
            pa.array([hashlib.md5(text.encode()).digest() for text in texts], pa.binary()),
            pa.array(list(keys.view(np.int64)), pa.list_(pa.int64()))], ["doc_id", "n_chars", "digest", "keys"])


def _near(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in blocks(blocks(batches, "text_a"), "text_b"):
        keep = []
        for a, b in zip(batch["text_a"].to_pylist(), batch["text_b"].to_pylist()):
            most = max(len(a), len(b)) * percent // 100
            # Unlike texts differ in more runs than so many edits can change, which is faster to see.
            lost = len(np.setdiff1d(runs(a), runs(b), assume_unique=True))
            keep.append(lost <= most * RUN and within(a, b, most))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _slots(hashes: np.ndarray, counters: int) -> np.ndarray:
    return (hashes & np.uint64(counters - 1)).astype(np.int64)


def _counted(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << bits, np.int64)
    for batch in blocks(batches):
        for text in batch["text"].to_pylist():
            np.add.at(counts, _slots(runs(text), len(counts)), 1)
    slots = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(counts[slots])], ["slot", "n"])


def _early(batches: Iterator[pa.RecordBatch], percent: int, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    changed = lambda size: size * percent // (100 - percent) * RUN
    for batch in blocks(batches):
        found, poor = [], []
        for text in batch["text"].to_pylist():
            own, most = runs(text), changed(len(text))
            first = own[np.argsort(counts[_slots(own, len(counts))], kind="stable")[:most + 1]].view(np.int64)
            # A text with so few distinct runs may share none with an edited copy, so it meets those that aren't
            # much richer under the value 0.
            poor.append(len(own) <= most)
            found.append(np.append(first, 0) if len(own) <= most + changed(-(-len(text) * 100 // (100 - percent))) else first)
        rows = pa.array(np.repeat(np.arange(len(batch)), [len(x) for x in found]))
        yield pa.RecordBatch.from_arrays([
            *(batch[name].take(rows) for name in ("head", "n", "component", "seeks")), pa.array(np.concatenate(found)),
            pa.array(poor, pa.bool_()).take(rows)], ["head", "n", "component", "seeks", "run", "poor"])
