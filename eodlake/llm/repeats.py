"""Removes passages that occur in earlier documents, with suffixes sorted by bucket-pointer refinement.

The text is never sorted as a whole. Each stretch of `length` bytes goes to the bucket of the least q-gram in
it, by hash; equal stretches have equal q-grams, so they meet. The neighbouring stretches of a text that share
a bucket form a slice. A first pass over the hashes of q-grams and slices alone tells which slices an earlier
document has as they are, and which buckets hold different slices. Only one copy of each of these is gathered,
and within a task the order of their stretches is refined by sorting on the buckets of later offsets, each
refinement reusing the ones before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window, functions as F

from eodlake.llm.storage import materialize
from eodlake.llm.texts import MULTIPLIER, HashSums, blocks, gather, mix, utf8

#: Texts are hashed in windows of so many bytes; hashes take about a hundred times as much.
WINDOW_BYTES = 500_000

LENGTH = 50
GRAM = 20
#: First letters of stretches that a slice of text has at most.
LONGEST_SLICE = 1_024
#: Different slices in a bucket before its stretches are dealt out one by one. So many take 4 MB at most.
CROWDED = 4_096
SLICE_BYTES = 2_000_000


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of every window."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _cut(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """First element of every part, where runs of the given sizes are cut to LONGEST_SLICE elements each."""
    parts = -(-sizes // LONGEST_SLICE)
    return np.repeat(first, parts) + gather(np.zeros(len(parts), np.int64), parts) * LONGEST_SLICE


class Stretches:
    """The bucket of the stretch that begins at each byte of some texts, where one fits.

    Neighbours of a text that share a bucket form a slice, cut from its beginning on if it is very long.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, length: int, skipped: int = 0) -> None:
        self.data, self.offsets, self.skipped = data, offsets, skipped
        sizes = np.diff(self.offsets)
        fits = np.maximum(sizes - length + 1, 0)
        self.starts = gather(self.offsets[:-1], fits)
        self.text = np.repeat(np.arange(len(sizes), dtype=np.int32), fits)
        self.buckets = np.zeros(0, np.uint64)
        if len(self.starts):
            gram = min(GRAM, length)
            sums = HashSums(self.data)
            at = np.arange(len(self.data) - gram + 1)
            self.sums = sums
            self.buckets = _least(sums.hashes(at, at + gram), length - gram + 1)[self.starts]
        begins = np.ones(len(self.starts), bool)
        begins[1:] = (self.buckets[1:] != self.buckets[:-1]) | (self.text[1:] != self.text[:-1])
        first = np.flatnonzero(begins)
        self.first = _cut(first, np.diff(np.append(first, len(self.starts))))
        self.sizes = np.diff(np.append(self.first, len(self.starts)))
        self.slices = np.zeros(0, np.uint64)
        if len(self.first):
            at = self.starts[self.first]
            self.slices = self.sums.hashes(at, at + self.sizes + length - 1)

    def without_last(self) -> int:
        """Takes the last slice out and returns its start."""
        last = self.first[-1]
        start = int(self.starts[last])
        self.starts, self.text, self.buckets = self.starts[:last], self.text[:last], self.buckets[:last]
        self.first, self.sizes, self.slices = self.first[:-1], self.sizes[:-1], self.slices[:-1]
        return start

    def listed(self, wanted: np.ndarray) -> np.ndarray:
        """For each stretch, whether its slice is among those that _wanted() gives."""
        return np.repeat(_isin(_within(self.slices, self.text[self.first]), wanted), self.sizes)


def _wanted(slices: pa.Array) -> np.ndarray:
    """Slices in the list of each text, as hashes that also tell the text."""
    of_text = np.repeat(np.arange(len(slices)), np.diff(slices.offsets.to_numpy()))
    return np.unique(_within(slices.flatten().to_numpy().view(np.uint64), of_text))


def _stretches(texts: pa.Array, length: int) -> Iterator[Stretches]:
    """The stretches of texts that are short together, or of one long text in windows.

    The last slice of a window may go on, so the next window begins with it.
    """
    data, offsets = utf8(texts)
    start = 0
    while len(texts) == 1 and len(data) - start > WINDOW_BYTES:
        found = Stretches(data[start:start + WINDOW_BYTES], np.array([0, WINDOW_BYTES]), length, start)
        start += found.without_last()
        yield found
    yield Stretches(data[start:], offsets if len(texts) != 1 else np.array([0, len(data) - start]), length, start)


def _within(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that also depend on the number of the text."""
    return mix(hashes + text.astype(np.uint64) * np.uint64(MULTIPLIER))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compresses the texts, which pass an exchange that several steps read."""
    compressor = zstandard.ZstdCompressor()
    for batch in batches:
        texts = batch["text"].cast(pa.large_binary() if pa.types.is_large_string(batch["text"].type) else pa.binary())
        yield _with_text(batch, pa.array([compressor.compress(text.as_buffer()) for text in texts], pa.binary()))


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts again, in batches that hold about WINDOW_BYTES of them; a longer text stands alone."""
    decompressor = zstandard.ZstdDecompressor()
    for batch in batches:
        start, size, texts = 0, 0, []
        for at, packed in enumerate(batch["text"]):
            text = decompressor.decompress(packed.as_buffer())
            if texts and size + len(text) > WINDOW_BYTES:
                yield _with_text(batch.slice(start, len(texts)), pa.array(texts, pa.large_binary()))
                start, size, texts = at, 0, []
            texts.append(text)
            size += len(text)
        if texts:
            yield _with_text(batch.slice(start), pa.array(texts, pa.large_binary()))


def _with_text(batch: pa.RecordBatch, text: pa.Array) -> pa.RecordBatch:
    at = batch.schema.get_field_index("text")
    return batch.set_column(at, "text", text)


def _grams(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """(gram, slice, place) for the slices of each document, each once a document."""
    for batch in _unpacked(batches):
        found = [(x.text[x.first], x.buckets[x.first], x.slices) for x in _stretches(batch["text"], length)]
        text, buckets, slices = (np.concatenate(column) for column in zip(*found))
        once = np.sort(np.unique(_within(slices, text), return_index=True)[1])  # in order, places compress well
        yield pa.RecordBatch.from_arrays([
            pa.array(buckets[once].view(np.int64)), pa.array(slices[once].view(np.int64)),
            batch["place"].take(pa.array(text[once]))], ["gram", "slice", "place"])


def _slices(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Slices of text whose bucket holds others, under the key of the bucket.

    In a crowded bucket each stretch is a slice with its own key. A stretch that an earlier document is known to
    have goes no further: it comes out without text, as removed.
    """
    for batch in _unpacked(batches):
        wanted = [_wanted(batch[name]) for name in ("copied", "open", "crowded")]
        for found in _stretches(batch["text"], length):
            yield _window_slices(batch, found, *(found.listed(slices) for slices in wanted), length)


def _window_slices(batch: pa.RecordBatch, found: Stretches, copied: np.ndarray, open_ones: np.ndarray, crowded: np.ndarray,
                   length: int) -> pa.RecordBatch:
    which = np.flatnonzero(copied | open_ones)
    starts, text, keys = found.starts[which], found.text[which], found.buckets[which]
    known, alone = copied[which], crowded[which]
    place = batch["place"].to_numpy()
    if alone.any():
        single = starts[alone]
        keys[alone] = found.sums.hashes(single, single + length)
        known[alone] = repeated(found.data, single, place[text[alone]], length)
    begins = np.ones(len(starts), bool)
    begins[1:] = ((starts[1:] != starts[:-1] + 1) | (text[1:] != text[:-1]) | (known[1:] != known[:-1])
                  | (keys[1:] != keys[:-1]) & ~known[1:])
    first = np.flatnonzero(begins)
    first = _cut(first, np.diff(np.append(first, len(starts))))
    lengths = np.diff(np.append(first, len(starts))) + length - 1
    sent = np.where(known[first], 0, lengths)
    body = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(first), [
        None, pa.py_buffer(np.concatenate([[0], np.cumsum(sent)]).astype(np.int64)),
        pa.py_buffer(found.data[gather(starts[first], sent)])]).cast(pa.binary())
    row = text[first]
    begin = starts[first] - found.offsets[row] + found.skipped
    return pa.RecordBatch.from_arrays([
        pa.array(keys[first].view(np.int64)), pa.array(place[row]), batch["version"].take(pa.array(row)),
        pa.array(begin.astype(np.int32)), pa.array(lengths.astype(np.int32)), body,
    ], ["key", "place", "version", "start", "length", "slice"])


def _isin(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Membership in a sorted array."""
    if not len(wanted):
        return np.zeros(len(values), bool)
    return wanted[np.minimum(np.searchsorted(wanted, values), len(wanted) - 1)] == values


def repeated(data: np.ndarray, starts: np.ndarray, place: np.ndarray, length: int) -> np.ndarray:
    """Whether the stretch from each start also begins in a document of a smaller place.

    Buckets of grams a quarter as long as a stretch are refined by sorting on the bucket at the next offset.
    That orders both halves of every stretch at once; their new buckets order the whole stretches.
    """
    gram = -(-length // 4)
    later = np.zeros(len(starts), bool)
    sums = HashSums(data)
    half = length - 2 * gram
    both = np.concatenate([starts, starts + half])
    bucket = _refined(sums.hashes(both, both + gram), sums.hashes(both + gram, both + 2 * gram))
    left, right = bucket[:len(starts)], bucket[len(starts):]
    open_ones = np.flatnonzero(np.bincount(left)[left] > 1)  # a bucket of one is in order already
    if len(open_ones):
        whole = left[open_ones] << 32 | right[open_ones]
        order = np.lexsort([place[open_ones], whole])
        whole, ordered = whole[order], place[open_ones][order]
        first = np.flatnonzero(np.append(True, whole[1:] != whole[:-1]))
        least = np.repeat(ordered[first], np.diff(np.append(first, len(whole))))
        later[open_ones[order]] = ordered > least
    return later


def _refined(bucket: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Numbers of the buckets that sorting by (bucket, following) leaves."""
    order = np.lexsort([following, bucket])
    new = np.zeros(len(order), np.int64)
    new[1:] = (np.diff(bucket[order]) != 0) | (np.diff(following[order]) != 0)
    result = np.empty(len(order), np.int64)
    result[order] = np.cumsum(new)
    return result


def _spans(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Spans to remove, from slices in order of their keys; whole keys are looked at together."""
    waiting: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        for part in blocks(iter([batch]), "slice", SLICE_BYTES):
            waiting.append(part)
            size += part["slice"].nbytes
            keys = part["key"].to_numpy()
            last = int(np.searchsorted(keys, keys[-1]))
            if size < SLICE_BYTES or not last:  # the last key may go on in the next part
                continue
            yield _removed([*waiting[:-1], part.slice(0, last)], length)
            waiting, size = [part.slice(last)], 0
    if waiting:
        yield _removed(waiting, length)


def _removed(parts: list[pa.RecordBatch], length: int) -> pa.RecordBatch:
    rows = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
    data, offsets = utf8(rows["slice"])
    place, start = rows["place"].to_numpy(), rows["start"].to_numpy()
    fits = np.maximum(np.diff(offsets) - length + 1, 0)
    starts = gather(offsets[:-1], fits)
    row = np.repeat(np.arange(len(fits)), fits)
    hit = np.flatnonzero(repeated(data, starts, place[row], length)) if len(starts) else np.zeros(0, np.int64)
    begins = np.flatnonzero(np.append(True, (np.diff(hit) != 1) | (np.diff(row[hit]) != 0))[:len(hit)])
    ends = np.append(begins[1:], len(hit)) - 1
    known = np.flatnonzero(fits == 0)
    at = np.concatenate([row[hit[begins]], known]) if len(hit) else known
    from_ = np.concatenate([start[row[hit[begins]]] + starts[hit[begins]] - offsets[row[hit[begins]]], start[known]])
    sizes = np.concatenate([ends - begins + length, rows["length"].to_numpy()[known]])
    return pa.RecordBatch.from_arrays([
        pa.array(place[at]), rows["version"].take(pa.array(at)), pa.array(from_, pa.int32()), pa.array(from_ + sizes, pa.int32()),
    ], ["place", "version", "start", "end"])


def _kept(batches: Iterator[pa.RecordBatch], length: int, whole_characters: bool) -> Iterator[pa.RecordBatch]:
    for batch in _unpacked(batches):
        spans, kept = [], []
        columns = (batch[name].to_pylist() for name in ("text", "version", "spans", "first"))
        for data, version, found, is_first in zip(*columns):
            merged: list[list[int]] = []
            cuts = [(x["start"], x["end"]) for x in found or () if x["version"] == version]
            if not is_first and len(data) >= length:
                cuts = [(0, len(data))]
            for start, end in sorted(cuts):
                while whole_characters and data[start] & 0xC0 == 0x80:
                    start -= 1
                while whole_characters and end < len(data) and data[end] & 0xC0 == 0x80:
                    end += 1
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(end, merged[-1][1])
                else:
                    merged.append([start, end])
            edges = [0, *(edge for span in merged for edge in span), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            spans.append([{"start": a, "end": b} for a, b in merged])
        rest = [i for i, name in enumerate(batch.schema.names) if name not in ("text", "version", "spans", "first")]
        yield pa.RecordBatch.from_arrays([
            *(batch.column(i) for i in rest), pa.array([len(x) for x in kept], pa.int64()),
            pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary()),
        ], [*(batch.schema.names[i] for i in rest), "n_kept", "spans", "kept"])


def without_repeats(docs: DataFrame, *more: Column, length: int = LENGTH, whole_characters: bool = False) -> DataFrame:
    """Removes every byte that lies in a stretch of `length` bytes which also begins in an earlier document.

    Texts are taken as UTF-8; earlier means a smaller doc_id, and rows without one come last. Stretches are
    judged on the texts as given. Returns one row per row of docs: doc_id, the columns `more` as a struct, n_kept
    (bytes), spans (start and end of each removed run, in bytes) and kept (the other bytes, joined). With
    whole_characters, a character that would lose some of its bytes goes as a whole. Rows with the same doc_id
    don't affect each other. Null and short texts stay as they are, null as empty. Other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("place")
    filler = "_" * (1 + max(map(len, docs.select(*more).columns), default=0))  # a struct can't be empty
    texts = docs.select("doc_id", place, F.hash(text).alias("version"), text.alias("text"),
                        F.struct(F.lit(0).alias(filler), *more).alias("more"))
    more_kind = texts.schema["more"].dataType.simpleString()
    texts = texts.mapInArrow(_packed, f"doc_id {kind}, place long, version int, text binary, more {more_kind}").where(
        "place is not null")  # always so; with it said, all joins below read one exchange
    # A copy of a whole text loses all of it, so only the first of each text goes on.
    firsts = materialize(docs.select(place, F.sha2(text, 256).alias("digest")).groupBy("digest").agg(
        F.min("place").alias("place")).select("place").distinct())
    asked = texts.join(firsts, "place", "left_semi").mapInArrow(  # all columns, as below, so that the joins share one exchange
        lambda batches: _grams(batches, length), "gram long, slice long, place long").repartition("gram")  # serves both windows
    # One small row a slice, which the windows stream; texts never gather under a frequent q-gram.
    first = F.col("place") == F.min("place").over(Window.partitionBy("gram", "slice"))
    kinds = F.sum(F.col("first").cast("long")).over(Window.partitionBy("gram"))
    listed = lambda condition: F.collect_list(F.when(condition, F.col("slice")))
    shared = asked.withColumn("first", first).withColumn("kinds", kinds).where("kinds > 1 or not first").groupBy("place").agg(
        listed(~F.col("first")).alias("copied"), listed(F.col("first")).alias("open"),
        listed(F.col("first") & (F.col("kinds") > CROWDED)).alias("crowded"))
    slices = texts.join(shared, "place").select(*texts.columns, "copied", "open", "crowded").mapInArrow(
        lambda batches: _slices(batches, length),
        "key long, place long, version int, start int, length int, slice binary")
    spans = slices.repartition("key").sortWithinPartitions("key").mapInArrow(
        lambda batches: _spans(batches, length), "place long, version int, start int, end int")
    per_document = spans.groupBy("place").agg(F.collect_list(F.struct("version", "start", "end")).alias("spans"))
    found = per_document.join(firsts.withColumn("first", F.lit(True)), "place", "full")
    return texts.join(found, "place", "left").select(*texts.columns, "spans", "first").drop("place").mapInArrow(
        lambda batches: _kept(batches, length, whole_characters),
        f"doc_id {kind}, more {more_kind}, n_kept long, "
        "spans array<struct<start: long, end: long>>, kept binary")
