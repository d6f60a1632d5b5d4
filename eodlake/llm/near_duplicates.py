"""Near-duplicate texts by min-max hashing: banded signatures find candidates, full shingle sets confirm them.

Each permutation of the shingle space yields two signature values, its minimum and its maximum over the
text's shingles, so a signature costs half the hash evaluations of one that keeps minima alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from eodlake.llm.components import connected
from eodlake.llm.storage import materialize
from eodlake.llm.texts import blocks, mix, shingles

PERMUTATIONS = 64
BANDS = 32
SKETCH_BITS = 2 * PERMUTATIONS
#: Two sets at the least similarity differ in a tenth of the sketch bits; six standard deviations more pass.
SKETCH_SLACK = 6.0
#: Most counters for how frequent shingles are. Shingles may share one, which costs time but no link.
MOST_COUNTER_BITS = 22


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups texts whose sets of `width`-word shingles have a Jaccard similarity of percent / 100 or more.

    Returns one row per row of docs: doc_id, n_shingles, component_id (smallest doc_id that links reach) and
    kept (doc_id = component_id). Texts with fewer words are one shingle. Texts that are null, empty or blank
    have no shingles and link with nothing. Rows that share a doc_id count as one document. A row without
    doc_id is kept and has no component. Other columns are ignored.

    Texts with equal sets are one class, found by an aggregate. Of the classes that share a band, each is
    compared with the one that shares most bands, so a large group of copies costs one comparison each.
    Where this leaves members of a band in several components, an exact prefix join finds the links between them.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = materialize(texts.mapInArrow(
        lambda batches: _signatures(batches, width),
        "doc_id long, n_shingles long, digest binary, bands array<long>, sketch array<long>"))
    heads = materialize(signed.where("n_shingles > 0 and doc_id is not null").groupBy("digest").agg(
        F.min("doc_id").alias("head"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"),
        F.first("sketch").alias("sketch")))
    members = heads.select("head", F.explode("bands").alias("band"))
    shared = materialize(members.join(
        members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1"), "band"))
    sketches = heads.select("head", "n", F.col("sketch")[0].alias("s0"), F.col("sketch")[1].alias("s1")).join(
        shared.groupBy("head").agg(F.sum("size").alias("degree")), "head")
    known = materialize(shared.drop("size").join(sketches, "head"))
    pivots = known.groupBy("band").agg(
        F.min(F.struct(-F.col("degree"), "head", "n", "s0", "s1")).alias("b"))
    pairs = known.select("band", F.struct("head", "n", "s0", "s1").alias("a")).join(pivots, "band").where(
        F.col("a.head") != F.col("b.head")).where(_alike("a", "b", percent))
    links = materialize(_confirmed(pairs.select("a.head", F.col("b.head").alias("pivot")), texts, width, percent))
    component = connected(links)
    more = _links_between(known, component, texts, width, percent)
    if more is not None:
        component = connected(links.unionByName(more))

    classes = heads.select("digest", "head").join(component, F.col("head") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "head").alias("found"))
    return signed.select("doc_id", "n_shingles", "digest").join(classes, "digest", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("found", "doc_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def _alike(a: str, b: str, percent: int):
    """Whether sizes and one-bit signature sketches allow the similarity."""
    apart = (1 - percent / 100) / 2
    most = SKETCH_BITS * apart + SKETCH_SLACK * (SKETCH_BITS * apart * (1 - apart)) ** 0.5
    differing = sum(F.bit_count(F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}"))) for s in ("s0", "s1"))
    small, large = (f(F.col(f"{a}.n"), F.col(f"{b}.n")) for f in (F.least, F.greatest))
    return (small * 100 >= large * percent) & (differing <= most)


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs (a, b) of doc ids whose full shingle sets are as similar as asked."""
    with_a = pairs.toDF("a", "b").distinct().join(texts.withColumnsRenamed({"doc_id": "a", "text": "text_a"}), "a")
    with_both = with_a.join(texts.withColumnsRenamed({"doc_id": "b", "text": "text_b"}), "b")
    return with_both.select("a", "b", "text_a", "text_b").mapInArrow(
        lambda batches: _similar(batches, width, percent), "a long, b long").distinct()


def _links_between(known: DataFrame, component: DataFrame, texts: DataFrame, width: int,
                   percent: int) -> DataFrame | None:
    """Links between members of a band that lie in different components; None if no band has such members.

    Two sets of similarity t share at least t / (1 + t) of their joint size. If the shingles of each set are in
    one common order, the first that two such sets share comes early in both. So a join on early shingles, which
    also looks at their places, finds every link. Frequent shingles come last, which keeps the join small.
    """
    placed = known.select("band", "head").join(component, F.col("head") == F.col("node"), "left").select(
        "band", "head", F.coalesce("component", "head").alias("component"))
    parts = placed.groupBy("band", "component").agg(F.count("*").alias("size"))
    mixed = parts.groupBy("band").agg(
        F.max(F.struct("size", "component"))["component"].alias("main"), F.sum("size").alias("members"),
        F.count("*").alias("parts")).where("parts > 1 and members > 2").select("band", "main")
    # Of two components in a band, at least one isn't the largest: its members look for the others.
    seekers = placed.join(mixed, "band").groupBy("head", "component").agg(
        F.max(F.col("component") != F.col("main")).alias("seeks"))
    opened = materialize(seekers.join(texts, F.col("head") == F.col("doc_id")).select(
        "head", "component", "seeks", "text"))
    documents = opened.count()
    if not documents:
        return None
    bits = min(MOST_COUNTER_BITS, 6 + documents.bit_length())
    summed = opened.select("text").mapInArrow(
        lambda batches: _counted(batches, width, bits), "slot int, n long").groupBy("slot").agg(
        F.sum("n").cast("int").alias("n")).toArrow()
    counts = np.zeros(1 << bits, np.int32)
    counts[summed["slot"].to_numpy()] = summed["n"].to_numpy()
    early = materialize(opened.mapInArrow(
        lambda batches: _early(batches, width, percent, counts),
        "head long, component long, seeks boolean, shingle long, place long, n long"))
    a, b = (F.struct("head", "component", "n", "place").alias(side) for side in "ab")
    rest = F.least(F.col("a.n") - F.col("a.place"), F.col("b.n") - F.col("b.place"))
    pairs = early.where("seeks").select("shingle", a).join(early.select("shingle", b), "shingle").where(
        (F.col("a.component") != F.col("b.component"))
        & (rest * (100 + percent) >= (F.col("a.n") + F.col("b.n")) * percent))
    return materialize(_confirmed(
        pairs.select(F.least("a.head", "b.head"), F.greatest("a.head", "b.head")),
        opened.select(F.col("head").alias("doc_id"), "text"), width, percent))


def _slots(hashes: np.ndarray, counters: int) -> np.ndarray:
    return (hashes & np.uint64(counters - 1)).astype(np.int64)


def _counted(batches: Iterator[pa.RecordBatch], width: int, bits: int) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << bits, np.int64)
    for batch in blocks(batches):
        np.add.at(counts, _slots(shingles(batch["text"], width)[0], len(counts)), 1)
    slots = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(counts[slots])], ["slot", "n"])


def _early(batches: Iterator[pa.RecordBatch], width: int, percent: int, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        hashes, bounds = shingles(batch["text"], width)
        found, sizes = [], []
        for i in range(len(batch)):
            distinct = np.unique(hashes[bounds[i]:bounds[i + 1]])
            order = np.argsort(counts[_slots(distinct, len(counts))], kind="stable")
            found.append(distinct[order[:len(distinct) - -(-len(distinct) * percent // 100) + 1]])
            sizes.append(len(distinct))
        lengths = np.array([len(x) for x in found])
        rows = pa.array(np.repeat(np.arange(len(batch)), lengths))
        yield pa.RecordBatch.from_arrays([
            *(batch[name].take(rows) for name in ("head", "component", "seeks")),
            pa.array(np.concatenate(found).view(np.int64)),
            pa.array(np.concatenate([np.arange(n) for n in lengths])), pa.array(np.repeat(sizes, lengths)),
        ], ["head", "component", "seeks", "shingle", "place", "n"])


def _signatures(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    draw = np.random.default_rng(20)
    factors = draw.integers(0, 2**32, PERMUTATIONS, np.uint32) | np.uint32(1)
    shifts = draw.integers(0, 2**32, PERMUTATIONS, np.uint32)
    rows = 2 * PERMUTATIONS // BANDS
    seeds = mix(np.arange(1, BANDS + 1, dtype=np.uint64))
    for batch in blocks(batches):
        hashes, bounds = shingles(batch["text"], width)
        sizes = np.diff(bounds)
        full = np.flatnonzero(sizes)
        starts = bounds[:-1][full]
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        signature = np.empty((len(full), 2 * PERMUTATIONS), np.uint32)
        for k in range(PERMUTATIONS if len(full) else 0):
            permuted = short * factors[k] + shifts[k]
            signature[:, 2 * k] = np.minimum.reduceat(permuted, starts)
            signature[:, 2 * k + 1] = np.maximum.reduceat(permuted, starts)
        keys = np.broadcast_to(seeds, (len(full), BANDS)).copy()
        for row in range(rows):
            keys = mix(keys + signature[:, row::rows].astype(np.uint64))
        # One well-mixed bit of every signature value.
        bits = (mix(signature.astype(np.uint64)) & np.uint64(1)).astype(np.uint8)
        sketch = np.packbits(bits, axis=1).view(np.int64)
        counts, digests = np.zeros(len(sizes), np.int64), [None] * len(sizes)
        for i, start in zip(full, starts):
            distinct = np.unique(hashes[start:start + sizes[i]])
            counts[i], digests[i] = len(distinct), hashlib.md5(distinct.tobytes()).digest()
        yield pa.RecordBatch.from_arrays([
            batch["doc_id"], pa.array(counts), pa.array(digests, pa.binary()),
            _lists(keys.view(np.int64), sizes > 0), _lists(sketch, sizes > 0),
        ], ["doc_id", "n_shingles", "digest", "bands", "sketch"])


def _lists(values: np.ndarray, filled: np.ndarray) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum(filled * values.shape[1])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.reshape(-1)))


def _similar(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in blocks(blocks(batches, "text_a"), "text_b"):
        (left, left_at), (right, right_at) = (shingles(batch[c], width) for c in ("text_a", "text_b"))
        keep = []
        for i in range(len(batch)):
            a = np.unique(left[left_at[i]:left_at[i + 1]])
            b = np.unique(right[right_at[i]:right_at[i + 1]])
            both = len(np.intersect1d(a, b, assume_unique=True))
            keep.append(both > 0 and 100 * both >= percent * (len(a) + len(b) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
