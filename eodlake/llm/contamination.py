"""Finds short test items inside long documents by size-partitioned MinHash containment search.

MinHash compares sets of like sizes. So items are partitioned by size, and for each partition documents are
read in overlapping windows about as long as its items: an item that a document contains then resembles one
window. Shared minima name candidates, and the full shingle sets decide. Minima say little about an item of a few
shingles, so those that must be there in full are looked up by their first one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from eodlake.llm.texts import blocks, shingles, words

PERMUTATIONS = 48
#: Items searched at once; more take further passes over the documents.
ITEMS_AT_ONCE = 50_000
SMALLEST = 8
FILTER_BITS = 18


class ItemIndex:
    """Minima of every item's shingles under each permutation, by size of item."""

    def __init__(self, items: pa.Table, width: int, percent: int) -> None:
        self.width, self.percent = width, percent
        self.ids, self.id_type = items["item_id"].to_pylist(), items["item_id"].type
        draw = np.random.default_rng(5)
        self.factors = draw.integers(0, 2**32, PERMUTATIONS, np.uint32) | np.uint32(1)
        self.shifts = draw.integers(0, 2**32, PERMUTATIONS, np.uint32)
        texts = pa.array(items["text"].to_pylist(), pa.string())
        hashes, bounds = shingles(texts, width)
        self.sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        sizes, lengths = np.diff(bounds), np.diff(words(texts)[1])
        #: Sorted hashes of runs of so many words, and the item of each, for items that are looked up exactly.
        self.runs = {}
        whole = (lengths >= width) & (100 * (sizes - 1) < percent * sizes)
        for count in range(1, width + 1):
            members = np.flatnonzero(whole if count == width else lengths == count)
            if len(members):
                runs, first = shingles(texts.take(pa.array(members)), count)
                order = np.argsort(runs[first[:-1]], kind="stable")
                self.runs[count] = runs[first[:-1]][order], members[order]
        by_size: dict[int, list[int]] = {}
        for item, size in enumerate(sizes):
            if lengths[item] >= width and not whole[item]:
                by_size.setdefault(max(SMALLEST, 1 << int(size - 1).bit_length()), []).append(item)
        self.partitions = {}
        for size, members in sorted(by_size.items()):
            minima = np.array([[self._permute(short(self.sets[i]), k).min() for i in members]
                               for k in range(PERMUTATIONS)], np.uint64)
            keys = (minima + (np.arange(PERMUTATIONS, dtype=np.uint64) << np.uint64(32))[:, None]).ravel()
            order = np.argsort(keys, kind="stable")
            seen = np.zeros((PERMUTATIONS, 1 << FILTER_BITS), bool)
            np.put_along_axis(seen, (minima & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64), True, 1)
            self.partitions[size] = keys[order], np.tile(members, PERMUTATIONS)[order], seen

    def _permute(self, values: np.ndarray, k: int) -> np.ndarray:
        return values * self.factors[k] + self.shifts[k]

    def find(self, texts: pa.Array) -> list[tuple[int, int, float]]:
        """(text, item, share of the item's shingles in the text) for each item that a text contains."""
        hashes, bounds = shingles(texts, self.width)
        if not len(hashes):
            return []
        found = self._resembling(hashes, bounds, len(texts)) if self.partitions else set()
        confirmed = []
        for count, (keys, members) in self.runs.items():
            if count == self.width:
                found |= _holders(hashes, bounds, keys, members)
            else:
                confirmed += [(i, item, 1.0) for i, item in _holders(*shingles(texts, count), keys, members)]
        document, row = np.zeros(0, np.uint64), -1
        for i, item in sorted(found):
            if i != row:
                document, row = np.unique(hashes[bounds[i]:bounds[i + 1]]), i
            wanted = self.sets[item]
            at = np.minimum(np.searchsorted(document, wanted), len(document) - 1)
            shared = int((document[at] == wanted).sum())
            if 100 * shared >= self.percent * len(wanted):
                confirmed.append((i, item, shared / len(wanted)))
        return confirmed

    def _resembling(self, hashes: np.ndarray, bounds: np.ndarray, count: int) -> set[tuple[int, int]]:
        """Pairs of a text and an item that share a minimum in some window about as long as the item."""
        # Minima over steps of half the smallest size; those of longer steps follow from them.
        step = SMALLEST // 2
        starts, text = _every(bounds, step)
        values = short(hashes)
        minima = np.stack([np.minimum.reduceat(self._permute(values, k), starts) for k in range(PERMUTATIONS)])
        found: set[tuple[int, int]] = set()
        for size in range(SMALLEST.bit_length() - 1, max(self.partitions).bit_length()):
            if 1 << size in self.partitions:
                found |= self._candidates(1 << size, minima, text)
            first = np.searchsorted(text, np.arange(count + 1))
            starts, text = _every(first, 2)
            minima = np.minimum.reduceat(minima, starts, axis=1)
        return found

    def _candidates(self, size: int, minima: np.ndarray, text: np.ndarray) -> set[tuple[int, int]]:
        """Pairs that share a minimum in a window of three steps, which holds any run of `size` shingles."""
        keys, members, seen = self.partitions[size]
        pairs = set()
        for k in range(PERMUTATIONS):
            window = minima[k].copy()
            for ahead in (1, 2):
                same = text[ahead:] == text[:-ahead] if ahead < len(text) else np.zeros(0, bool)
                window[:len(same)][same] = np.minimum(window[:len(same)], minima[k][ahead:])[same]
            maybe = np.flatnonzero(seen[k][window & np.uint32((1 << FILTER_BITS) - 1)])
            wanted = window[maybe].astype(np.uint64) + np.uint64(k << 32)
            first, last = np.searchsorted(keys, wanted), np.searchsorted(keys, wanted, "right")
            for place in np.flatnonzero(last > first):
                pairs.update((int(text[maybe[place]]), int(item)) for item in members[first[place]:last[place]])
        return pairs


def _holders(hashes: np.ndarray, bounds: np.ndarray, keys: np.ndarray, members: np.ndarray) -> set[tuple[int, int]]:
    """Pairs of a text and an item whose key is among the text's hashes; keys are sorted."""
    first = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
    hits = np.flatnonzero(keys[first] == hashes)
    text = np.searchsorted(bounds, hits, "right") - 1
    pairs = set()
    for i, place in np.unique(np.stack([text, first[hits]], 1), axis=0).tolist():
        pairs.update((i, int(item)) for item in members[place:np.searchsorted(keys, keys[place], "right")])
    return pairs


def short(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.uint32)


def _every(bounds: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of steps within each run between bounds, and the number of the run of each."""
    counts = -(-np.diff(bounds) // step)
    run = np.repeat(np.arange(len(counts)), counts)
    nth = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
    return bounds[:-1][run] + nth * step, run


def _indexes(items: DataFrame, width: int, percent: int) -> Iterator[ItemIndex]:
    """Indexes of all items, each of about ITEMS_AT_ONCE, so that it fits every executor."""
    items = items.where("text is not null").select("item_id", F.col("text").cast("string").alias("text"))
    parts = -(-items.count() // ITEMS_AT_ONCE)
    for part in range(parts):
        yield ItemIndex(items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).toArrow(), width, percent)


def contained_items(docs: DataFrame, items: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Pairs of a document and an item of whose `width`-word shingles it has percent / 100 or more.

    Returns doc_id, item_id and containment, a row for each such pair of rows. An item with fewer words than
    `width` is in every document that has these words in a row. Null and blank texts contain nothing and are in nothing.
    Other columns are ignored.
    """
    kinds = docs.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, containment double"
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    found = docs.sparkSession.createDataFrame([], schema)
    for index in _indexes(items, width, percent):
        found = found.unionByName(texts.mapInArrow(lambda batches, index=index: _pairs(batches, index), schema))
    return found


def _pairs(batches: Iterator[pa.RecordBatch], index: ItemIndex) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        rows, items, shares = zip(*found) if (found := index.find(batch["text"])) else ((), (), ())
        yield pa.RecordBatch.from_arrays([
            batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array([index.ids[i] for i in items], index.id_type),
            pa.array(shares, pa.float64())], ["doc_id", "item_id", "containment"])


def without_items(docs: DataFrame, items: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of docs, with all their columns, that contain none of the items as contained_items() has it."""
    for index in _indexes(items, width, percent):
        docs = docs.mapInArrow(lambda batches, index=index: _clean(batches, index), docs.schema)
    return docs


def _clean(batches: Iterator[pa.RecordBatch], index: ItemIndex) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        keep = np.ones(len(batch), bool)
        keep[[row for row, _, _ in index.find(batch["text"])]] = False
        yield batch.filter(pa.array(keep))
