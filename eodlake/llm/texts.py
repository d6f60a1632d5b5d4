"""Vectorised helpers on Arrow batches of texts: blocks of bounded size, words and word shingles as hashes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2_000_000
MULTIPLIER = 0x9E3779B97F4A7C15
SPACES = bytes([0x20, *range(0x09, 0x0E)])


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches so that the texts of each hold about max_bytes; a longer text stands alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts (or binary values) back to back, and the offset of each and of the end; null is empty."""
    binary = pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type)
    column = pc.fill_null(column, b"" if binary else "").cast(pa.large_binary() if binary else pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that every bit depends on all of them (the splitmix64 finaliser)."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(MULTIPLIER, -1, 2**64)
    both = []
    for base in (MULTIPLIER, inverse):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


class HashSums:
    """Sums over bytes from which the hash of any span of them follows."""

    def __init__(self, data: np.ndarray) -> None:
        powers, self.inverses = _powers(1 << max(21, int(len(data)).bit_length()))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:len(data)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hash of each byte span; equal spans have equal hashes wherever they stand."""
        return mix((self.sums[ends] - self.sums[starts]) * self.inverses[starts] + (ends - starts).astype(np.uint64))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span; equal spans have equal hashes wherever they stand."""
    return HashSums(data).hashes(starts, ends)


def _byte_table(lower: bool) -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[ord("A"):ord("Z") + 1] += 32
    return table


LOWER = _byte_table(True)
IS_SPACE = np.isin(np.arange(256), list(SPACES))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word: a run of bytes other than space, tab, line and page breaks within a text."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~IS_SPACE[data]
    follows = np.zeros(len(data) + 1, bool)
    follows[1:] = inside[:-1]
    follows[offsets] = False
    goes_on = np.zeros(len(data) + 1, bool)
    goes_on[:-1] = inside[1:]
    goes_on[offsets[1:][offsets[1:] > 0] - 1] = False
    return np.flatnonzero(inside & ~follows), np.flatnonzero(inside & ~goes_on) + 1


def words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the texts in order, A-Z counting as a-z, and the index of each text's first word (and the end)."""
    data, offsets = utf8(column)
    starts, ends = word_spans(data, offsets)
    return span_hashes(LOWER[data], starts, ends), np.searchsorted(starts, offsets)


def shingles(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of `width` words, and the index of each text's first run (and the end).

    A text with fewer words gives one run of all its words; a text without words gives none.
    """
    hashes, first = words(column)
    counts = np.diff(first)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    starts = np.repeat(first[:-1] - bounds[:-1], sizes) + np.arange(bounds[-1])
    lengths = np.repeat(np.minimum(counts, width), sizes)
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    total = lengths.astype(np.uint64)
    for place in range(width):
        word = np.where(place < lengths, padded[starts + place], np.uint64(0))
        total = total * np.uint64(MULTIPLIER) + word
    return mix(total), bounds


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of all elements of the runs [start, start + length), one run after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))
