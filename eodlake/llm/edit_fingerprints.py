"""Fingerprints under which texts that differ by few edits look alike.

Random walks embed strings so that edit distance becomes Hamming distance: a walk over the characters repeats
each of them for a random time, which depends on step and character alone, so two walks that an edit puts out
of step soon fall into step again. Texts are cut where their content says so and each piece is embedded. A
band samples a few places of the embedding; the fingerprint keeps the least sample of every band.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from eodlake.llm.texts import blocks, gather, mix

BANDS = 32
SAMPLED = 6
LONGEST_PIECE = 48
STEPS = 2 * LONGEST_PIECE
CUT_ONE_IN = 24
#: Documents that are read in order by one task.
DOCS_TOGETHER = 2_000
LEAST_ID = -(2**63)


def _samples() -> list[list[int]]:
    """The bands that sample each step."""
    draw = np.random.default_rng(11)
    at: list[list[int]] = [[] for _ in range(STEPS)]
    for band in range(BANDS):
        for step in draw.choice(STEPS, SAMPLED, replace=False):
            at[step].append(band)
    return at


SAMPLES = _samples()


def signatures(texts: list[str]) -> np.ndarray:
    """One row of BANDS 16-bit numbers a text; the share of equal numbers says how alike two texts are.

    An empty text has a row of zeros, which no other text has.
    """
    least = least_samples(texts)
    filled = np.array([bool(text) for text in texts], bool)
    return np.where(filled[:, None], np.maximum(least & np.uint64(0xFFFF), 1), 0).astype(np.uint16)


def least_samples(texts: list[str]) -> np.ndarray:
    """One row a text with the least sample of every band, as 64-bit hashes; zeros for an empty text."""
    lengths = np.array([len(text) for text in texts], np.int64)
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    result = np.zeros((len(texts), BANDS), np.uint64)
    if not len(points):
        return result
    recent = points * np.uint32(0x9E3779B1)
    for back, factor in ((1, 0x85EBCA77), (2, 0xC2B2AE3D), (3, 0x27D4EB2F)):
        recent[back:] += points[:-back] * np.uint32(factor)
    cuts = np.zeros(len(points) + 1, bool)
    cuts[1:] = (recent >> np.uint32(8)) % np.uint32(CUT_ONE_IN) == 0
    for early in (1, 2, 3):  # there the characters before belong to another text
        cuts[np.minimum(bounds + early, len(points))] = False
    cuts[bounds] = True
    starts = np.flatnonzero(cuts)
    sizes = np.diff(starts)
    parts = -(-sizes // LONGEST_PIECE)
    place = gather(np.zeros(len(parts), np.int64), parts)
    starts = np.repeat(starts[:-1], parts) + place * LONGEST_PIECE
    ends = np.append(starts[1:], len(points)).astype(np.int32)
    bands = np.zeros((BANDS, len(starts)), np.uint32)
    at = starts.astype(np.int32)
    walked = np.append(points, np.uint32(0)) + np.uint32(1)
    for step in range(STEPS):
        character = np.where(at < ends, walked[at], np.uint32(0))
        for band in SAMPLES[step]:
            bands[band] = (bands[band] ^ character) * np.uint32(0x01000193) + np.uint32(step)
        spread = (character + np.uint32(step)) * np.uint32(0x9E3779B1)
        spread ^= spread >> np.uint32(15)
        at += (spread * np.uint32(0x85EBCA77) >> np.uint32(31)).astype(np.int32)
        np.minimum(at, ends, out=at)
    filled = np.flatnonzero(lengths)
    first = np.searchsorted(starts, bounds[filled])
    for band in range(BANDS):
        result[filled, band] = np.minimum.reduceat(mix(bands[band].astype(np.uint64) + np.uint64(band << 32)), first)
    return result


def edited(text: str, following: str) -> str:
    """text with its last third replaced by as many characters from the start of the following text."""
    third = len(text) // 3
    return text[:len(text) - third] + following[:third]


def fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every whole text and of its edited form, in which the next document's start replaces its last third.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint (hexadecimal), near_edited and
    near_next (likeness to the edited form and to the next document, 0 to 1). The next document is the one with
    the next smaller doc_id; after the last comes the first. Rows with equal ids follow each other by text; rows
    without one come last. A null text counts as empty. Other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(LEAST_ID)).alias("place"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    ranges = 1 + docs.count() // DOCS_TOGETHER
    bounds = np.unique(texts.approxQuantile("place", [i / ranges for i in range(1, ranges)], 0.1 / ranges)
                       if ranges > 1 else []).astype(np.int64)
    # The next document of a range's last one heads the range below, so every head is also sent one range up.
    heads = dict(map(tuple, texts.select("place").mapInArrow(
        lambda batches: _heads(batches, bounds), "range int, place long").groupBy("range").agg(F.max("place")).collect()))
    filled = sorted(heads)
    above = {heads[low]: high for low, high in zip(filled, [*filled[1:], *filled[:1]])}
    placed = texts.mapInArrow(lambda batches: _placed(batches, bounds, above),
                              f"doc_id {kind}, place long, text string, range int, copy boolean")
    ordered = placed.repartition("range").sortWithinPartitions("range", "copy", F.desc("place"), "text")
    return ordered.select("doc_id", "text", "copy").mapInArrow(
        _compared, f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                   "near_edited double, near_next double")


def _heads(batches: Iterator[pa.RecordBatch], bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        place = np.sort(batch["place"].to_numpy())
        ranges = np.searchsorted(bounds, place, "right")
        last = np.flatnonzero(np.append(ranges[1:] != ranges[:-1], True)) if len(place) else []
        yield pa.RecordBatch.from_arrays([pa.array(ranges[last].astype(np.int32)), pa.array(place[last])],
                                         ["range", "place"])


def _placed(batches: Iterator[pa.RecordBatch], bounds: np.ndarray, above: dict[int, int]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "place", "text", "range", "copy"]
    for batch in batches:
        place = batch["place"].to_numpy()
        ranges = np.searchsorted(bounds, place, "right").astype(np.int32)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ranges), pa.array(np.zeros(len(place), bool))], names)
        head = np.flatnonzero(np.isin(place, list(above)))
        if len(head):
            copies = batch.take(pa.array(head))
            yield pa.RecordBatch.from_arrays([
                *copies.columns, pa.array([above[at] for at in place[head].tolist()], pa.int32()),
                pa.array(np.ones(len(head), bool))], names)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting = None
    for batch in blocks(batches, max_bytes=1_000_000):
        if waiting is not None:
            batch = pa.Table.from_batches([waiting, batch]).combine_chunks().to_batches()[0]
        waiting = batch.slice(len(batch) - 1)
        copies = batch["copy"].to_numpy(zero_copy_only=False)
        texts = batch["text"].to_pylist()
        rows = np.flatnonzero(~copies[:-1])  # a range ends with a copy, so each of these has its next one behind it
        changed = [edited(texts[i], texts[i + 1]) for i in rows]
        own, other = signatures(texts), signatures(changed)
        yield pa.RecordBatch.from_arrays([
            batch["doc_id"].take(pa.array(rows)), pa.array([len(texts[i]) for i in rows], pa.int64()),
            pa.array([hashlib.sha256(text.encode()).hexdigest() for text in changed], pa.string()),
            pa.array([own[i].tobytes().hex() for i in rows], pa.string()),
            pa.array([row.tobytes().hex() for row in other], pa.string()),
            pa.array((own[rows] == other).mean(1)), pa.array((own[rows] == own[rows + 1]).mean(1)),
        ], ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])
