"""Packs tokenized documents into sequences of fixed length, by minimum bin slack.

Which lengths share a sequence depends on nothing but how many pieces there are of each length. That table
has one row a length, whatever the size of the corpus, so the packing is planned on it; Spark numbers the
pieces of each length and looks up the place of each in the plan.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from eodlake.llm.storage import materialize
from eodlake.llm.texts import blocks
from eodlake.llm.tokens import word_tokenizer

CAPACITY = 4096
END_ID = 1
#: Pieces that are numbered together.
GROUP_ROWS = 50_000


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Places every document, tokenized and ended by end_id, in sequences of at most `capacity` tokens.

    Returns one row a piece: doc_id, piece (from 0), start (tokens of the document before it), length,
    ids_crc32 (of the ids as little-endian unsigned 32-bit numbers), sequence_id and offset (place in the
    sequence). Only a document longer than `capacity` has several pieces. Null and empty texts are end_id
    alone. Repeated rows and rows without doc_id are packed like any other; other columns are ignored.
    """
    pieces = docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        lambda batches: _pieces(batches, tokenizer_file, capacity, end_id),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long")
    return pack(pieces, capacity)


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer_file: str, capacity: int,
            end_id: int) -> Iterator[pa.RecordBatch]:
    tokenizer = word_tokenizer(tokenizer_file)
    end = np.array([end_id], "<u4").tobytes()
    for batch in blocks(batches, max_bytes=4_000_000):
        ids, at = tokenizer.encode(batch["text"])
        totals = np.diff(at) + 1
        counts = -(-totals // capacity)
        row = np.repeat(np.arange(len(batch)), counts)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        start = piece * capacity
        length = np.minimum(totals[row] - start, capacity)
        last = start + length == totals[row]
        first = at[:-1][row] + start
        data = memoryview(ids).cast("B")
        sums = [crc32(end, value) if is_last else value for value, is_last in zip(
            map(crc32, (data[4 * a:4 * b] for a, b in zip(first.tolist(), (first + length - last).tolist()))), last)]
        yield pa.RecordBatch.from_arrays([
            batch["doc_id"].take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length),
            pa.array(sums, pa.int64())], ["doc_id", "piece", "start", "length", "ids_crc32"])


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds sequence_id and offset to rows of a `length` from 1 to capacity, so that few sequences hold them all."""
    pieces = materialize(pieces.withColumn("_group", F.xxhash64("doc_id", "start")))
    groups = 1 + pieces.count() // GROUP_ROWS
    pieces = pieces.withColumn("_group", F.pmod("_group", F.lit(groups)))
    sizes = materialize(pieces.groupBy("length", "_group").agg(F.count("*").alias("_size")))
    counts = sizes.groupBy("length").agg(F.sum("_size")).collect()
    slots = _slots(plan(dict(map(tuple, counts)), capacity))
    # A length may hold most pieces, so they are numbered within a group, after those of the groups before.
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "_group", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_first"))
    within = Window.partitionBy("length", "_group").orderBy(*(c for c in pieces.columns if c != "_group"))
    numbered = pieces.withColumn("_number", F.row_number().over(within)).join(firsts, ["length", "_group"]).select(
        *pieces.columns[:-1], (F.col("_first") + F.col("_number") - 1).alias("_number"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in numbered.schema[:-1])
    return numbered.mapInArrow(lambda batches: _placed(batches, slots), schema + ", sequence_id long, offset long")


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Packs counts[length] pieces of each length: (number of sequences, pieces of each length in one of them).

    The longest piece that is left opens a sequence. Subset sums of the other lengths, kept as the bits of one
    integer, show the fullest sequence around it. That combination is used as often as the counts allow, which
    uses up at least one length, so the plan has at most as many entries as there are lengths, times a few.
    """
    left = {length: counts[length] for length in sorted(counts, reverse=True) if counts[length]}
    done = []
    while left:
        longest = next(iter(left))
        chosen = {longest: 1}
        for length in _fullest(left, longest, capacity - longest):
            chosen[length] = chosen.get(length, 0) + 1
        times = min(left[length] // uses for length, uses in chosen.items())
        done.append((times, chosen))
        for length, uses in chosen.items():
            left[length] -= times * uses
            if not left[length]:
                del left[length]
    return done


def _fullest(left: dict[int, int], opened: int, room: int) -> list[int]:
    """Lengths whose sum comes closest to room, with no length more often than it is left."""
    sums, whole, steps = 1, (1 << (room + 1)) - 1, []
    for length, count in left.items():
        if length > room:
            continue
        copies = min(count - (length == opened), room // length)
        times = 1
        while copies > 0 and not sums >> room:
            times = min(times, copies)
            steps.append((length, times, sums))
            sums |= (sums << (length * times)) & whole
            copies -= times
            times *= 2
        if sums >> room:
            break
    total, chosen = sums.bit_length() - 1, []
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            chosen += [length] * times
            total -= length * times
    return chosen


def _slots(planned: list[tuple[int, dict[int, int]]]) -> dict[str, np.ndarray]:
    """Where the pieces of each length go, in order of length and number."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for times, chosen in planned:
        offset = 0
        for length, uses in chosen.items():
            rows.append((length, used.get(length, 0), uses, sequence, offset))
            used[length] = used.get(length, 0) + times * uses
            offset += length * uses
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return dict(zip(("length", "first", "uses", "sequence", "offset"), table.T))


def _placed(batches: Iterator[pa.RecordBatch], slots: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    keys = slots["length"] * 2**48 + slots["first"]
    for batch in batches:
        length, number = (batch[c].to_numpy() for c in ("length", "_number"))
        slot = np.searchsorted(keys, length * 2**48 + number, "right") - 1
        nth = number - slots["first"][slot]
        uses = slots["uses"][slot]
        arrays = [*batch.select([n for n in batch.schema.names if n != "_number"]).columns,
                  pa.array(slots["sequence"][slot] + nth // uses),
                  pa.array(slots["offset"][slot] + nth % uses * length)]
        yield pa.RecordBatch.from_arrays(
            arrays, [*(n for n in batch.schema.names if n != "_number"), "sequence_id", "offset"])
