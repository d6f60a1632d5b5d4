"""Language identification with string kernels.

Two texts are as alike as the character n-grams of several lengths that occur in both (a blended presence
spectrum), normalised by their numbers. A Nyström map over landmark texts turns the kernel into features for
one-versus-rest ridge regression. The presence kernel is an inner product, so landmarks, map and regression
fold into one matrix, and a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from eodlake.llm.texts import blocks, utf8

NGRAMS = (3, 4, 5)
SLOT_BITS = 13
SEGMENT_BYTES = 2_000
#: Segments whose n-grams are held at once, 32 kB each.
SEGMENTS = 500
RIDGE = 1e-2
UNKNOWN = "und"


class LanguageModel:
    """Weights of hashed n-grams for every language."""

    def __init__(self, languages: list[str], weights: np.ndarray, offsets: np.ndarray) -> None:
        self.languages, self.weights, self.offsets = languages, weights, offsets

    def scores(self, texts: pa.Array) -> np.ndarray:
        """One row of language scores a text: the mean over its segments, by length."""
        total, length = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for presence, sizes, row in _presence(texts):
            raw = presence @ self.weights / np.maximum(np.sqrt(presence.sum(1)), 1)[:, None] + self.offsets
            np.add.at(total, row, raw * sizes[:, None])
            np.add.at(length, row, sizes)
        return total / np.maximum(length, 1)[:, None]


def _presence(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hashed n-grams present in each segment of the texts (0 or 1), the segments' bytes and text numbers.

    A few hundred segments come at a time, so a text of any length takes little more memory than itself.
    """
    data, offsets = utf8(pc.utf8_lower(texts))
    lengths = np.diff(offsets)
    counts = -(-lengths // SEGMENT_BYTES)
    row = np.repeat(np.arange(len(lengths)), counts)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = offsets[:-1][row] + nth * SEGMENT_BYTES
    sizes = np.minimum(SEGMENT_BYTES, offsets[1:][row] - starts)
    for first in range(0, len(row), SEGMENTS):
        part = slice(first, first + SEGMENTS)
        end = starts[part][-1] + sizes[part][-1]
        yield _segment_presence(data[starts[first]:end], sizes[part]), sizes[part], row[part]


def _segment_presence(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The same for segments that stand back to back."""
    segment = np.repeat(np.arange(len(sizes), dtype=np.int64), sizes) << SLOT_BITS
    presence = np.zeros((len(sizes), 1 << SLOT_BITS), np.float32)
    flat = presence.reshape(-1)
    wide = np.concatenate([data, np.zeros(max(NGRAMS), np.uint8)]).astype(np.uint64)
    gram = wide[:len(data)].copy()
    for n in range(1, max(NGRAMS)):
        gram = gram << np.uint64(8) | wide[n:n + len(data)]
        if n + 1 in NGRAMS:
            slots = (gram + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SLOT_BITS)
            inside = segment[:-n] == segment[n:]
            flat[(segment[:-n] + slots[:-n].astype(np.int64))[inside]] = 1
    return presence


def _normalised(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Presence of n-grams in each segment, scaled to length one, and the segments' text numbers."""
    found = list(_presence(texts))
    presence, row = np.concatenate([x[0] for x in found]), np.concatenate([x[2] for x in found])
    presence /= np.maximum(np.sqrt(presence.sum(1)), 1)[:, None]
    return presence, row


def train(docs: DataFrame, rows_per_language: int = 1_000, landmarks: int = 400) -> LanguageModel:
    """Learns from the columns text and lang of docs; rows where either is null or text is empty don't count.

    About rows_per_language texts of each language are used, drawn row by row, so that a large group of copies
    adds no more than its share, and of each a segment of 2,000 characters at a random place. If no row is left, the model knows no language.
    """
    labelled = docs.where("text is not null and lang is not null and text != ''").select("lang", "text")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((1 << SLOT_BITS, 0), np.float32), np.zeros(0))
    share = F.element_at(F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, rows_per_language / n))),
                         F.col("lang"))
    drawn = labelled.where(F.rand(1) < share).select(
        "lang", F.expr(f"substring(text, 1 + pmod(xxhash64(text, 1), greatest(1, length(text) - {SEGMENT_BYTES})), "
                       f"{SEGMENT_BYTES})").alias("text")).toArrow().combine_chunks()
    order = np.lexsort([drawn["text"].to_numpy(), drawn["lang"].to_numpy()])
    drawn = drawn.take(pa.array(np.random.default_rng(1).permutation(order)))
    languages = sorted(counts)
    texts, spoken = pa.array(drawn["text"].to_pylist(), pa.string()), np.array(drawn["lang"].to_pylist())
    marks = _normalised(texts[:landmarks])[0][:landmarks]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    used = values > 1e-6 * values[-1]
    to_features = vectors[:, used] / np.sqrt(values[used])
    features, languages_of = [], []
    for start in range(0, len(texts), landmarks):  # the presence matrix of all texts would fill the driver
        presence, row = _normalised(texts[start:start + landmarks])
        features.append(presence @ marks.T @ to_features)
        languages_of.append(spoken[start + row])
    features = np.concatenate(features)
    spoken = np.array(languages)[None, :] == np.concatenate(languages_of)[:, None]
    weight = np.sqrt(1 / np.maximum(spoken.sum(0), 1))[spoken.argmax(1)][:, None]  # languages count alike
    inputs = np.concatenate([features, np.ones((len(features), 1))], 1) * weight
    penalty = np.eye(inputs.shape[1]) * RIDGE
    penalty[-1, -1] = 1e-9
    solved = np.linalg.solve(inputs.T @ inputs + penalty, inputs.T @ (spoken * weight))
    return LanguageModel(languages, (marks.T @ (to_features @ solved[:-1])).astype(np.float32), solved[-1])


def identify(docs: DataFrame, model: LanguageModel, *more: Column) -> DataFrame:
    """Predicts the language of every whole text: doc_id, the columns `more`, lang_pred and score (0 to 1).

    lang_pred is a language of the model, or `und` with score 0 if the text is null or has no letter. Every
    input row gives one row, repeated ones too; other columns are ignored.
    """
    chosen = docs.select("doc_id", *more, F.col("text").cast("string").alias("text"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema[:-1])
    return chosen.mapInArrow(lambda batches: _identified(batches, model), kept + ", lang_pred string, score double")


def _identified(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    names = np.array([*model.languages, UNKNOWN], object)
    for batch in blocks(batches, max_bytes=1_000_000):
        text = batch.column(batch.num_columns - 1)
        scores = model.scores(text)
        worded = pc.fill_null(pc.match_substring_regex(text, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        scores = np.concatenate([scores, np.where(worded, -np.inf, np.inf)[:, None]], 1)  # the last stands for unknown
        best = scores.argmax(1)
        known = best < len(model.languages)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array(names[best], pa.string()),
             pa.array(np.where(known, np.clip(scores.max(1), 0, 1), 0.0))],
            [*batch.schema.names[:-1], "lang_pred", "score"])
