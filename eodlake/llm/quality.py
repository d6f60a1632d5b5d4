"""Text quality by positive-unlabelled learning.

Trusted good texts and unlabelled web text are enough: with the share of good texts estimated, the risk of a
classifier on the bad ones is its risk on unlabelled text less that on the good. That estimate is kept from
falling below zero, or a flexible model would fit its own sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from eodlake.llm.texts import blocks, span_hashes, utf8, word_spans

HIDDEN = 24
STEPS = 1_500
RATE = 0.01


def features(texts: pa.Array) -> np.ndarray:
    """Shape of each text: frequencies of ASCII characters, and how long, varied and repetitive its words are."""
    data, offsets = utf8(texts)
    starts, ends = word_spans(data, offsets)
    first = np.searchsorted(starts, offsets)
    words = np.diff(first)
    n_bytes = np.diff(offsets)
    row = np.repeat(np.arange(len(n_bytes), dtype=np.int64), n_bytes)
    frequency = np.bincount(row * 128 + np.minimum(data, 127), minlength=128 * len(n_bytes)).reshape(-1, 128)
    letters = frequency[:, 65:91].sum(1), frequency[:, 97:123].sum(1)
    of_word = np.repeat(np.arange(len(words)), words)
    hashes = span_hashes(data, starts, ends)
    share = lambda flags: np.bincount(of_word[flags], minlength=len(words)) / np.maximum(words, 1)
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (of_word[1:] == of_word[:-1])
    lengths = ends - starts
    last = data[ends - 1]
    marked = ~((last >= 48) & (last <= 57) | (last >= 65) & (last <= 90) | (last >= 97) & (last <= 122) | (last >= 128))
    shape = [np.log1p(n_bytes), np.log1p(words), letters[0] / np.maximum(letters[0] + letters[1], 1), share(again),
             share(marked), share(lengths == 1), np.bincount(of_word, lengths, len(words)) / np.maximum(words, 1) / 10]
    signs = frequency[:, [c for c in range(33, 127) if not chr(c).isalnum()]]
    return np.concatenate([np.stack(shape, 1), np.sqrt(signs / np.maximum(n_bytes, 1)[:, None]) * 5], 1)


class QualityModel:
    """A network of one hidden layer on standardised features."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, weights: list[np.ndarray]) -> None:
        self.mean, self.scale, self.weights = mean, scale, weights

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is good."""
        return self.chances(features(texts))

    def chances(self, shapes: np.ndarray) -> np.ndarray:
        """The same for texts of which the features are given."""
        inputs = np.clip((shapes - self.mean) / self.scale, -8, 8)
        return 1 / (1 + np.exp(-_forward(self.weights, inputs)[1]))


def _forward(weights: list[np.ndarray], inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(inputs @ weights[0] + weights[1])
    return hidden, np.clip(hidden @ weights[2] + weights[3], -30, 30)


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float) -> QualityModel:
    """Minimises the non-negative risk estimate with logistic loss, by Adam on all rows given."""
    mean, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    inputs = np.clip((np.concatenate([good, unlabelled]) - mean) / scale, -8, 8)
    is_good = np.arange(len(inputs)) < len(good)
    draw = np.random.default_rng(3)
    weights = [draw.normal(0, inputs.shape[1] ** -0.5, (inputs.shape[1], HIDDEN)), np.zeros(HIDDEN),
               draw.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    for step in range(1, STEPS + 1):
        hidden, raw = _forward(weights, inputs)
        chance = 1 / (1 + np.exp(-raw))
        as_bad = np.logaddexp(0, raw)  # loss of each row if it is bad
        rest = as_bad[~is_good].mean() - prior * as_bad[is_good].mean()
        slope_bad = np.where(is_good, -prior / len(good), 1 / len(unlabelled)) * chance
        slope_good = np.where(is_good, prior / len(good), 0.0) * (chance - 1)
        slope = slope_good + slope_bad if rest >= 0 else -slope_bad
        back = np.outer(slope, weights[2]) * (1 - hidden**2)
        gradients = [inputs.T @ back + 1e-4 * weights[0], back.sum(0), hidden.T @ slope + 1e-4 * weights[2],
                     slope.sum(keepdims=True)]
        for w, g, m in zip(weights, gradients, moments):
            m[0] = 0.9 * m[0] + 0.1 * g
            m[1] = 0.999 * m[1] + 0.001 * g * g
            w -= RATE * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.999**step)) + 1e-8)
    return QualityModel(mean, scale, weights)


def estimated_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good texts among the unlabelled, given the features of both.

    Above any threshold of a score, unlabelled texts are at least as frequent as the good ones among them. So the
    share is at most the ratio of both frequencies, and close to it where hardly any bad text scores as high. One half
    of the rows gives the score and the other the ratio, then the other way round; the lower of both bounds counts.
    """
    bounds = []
    for learnt, judged in ((0, 1), (1, 0)):
        model = fit(good[learnt::2], unlabelled[learnt::2], 0.5)
        trusted, others = (np.sort(model.chances(rows[judged::2])) for rows in (good, unlabelled))
        thresholds = np.unique(trusted)
        above = [1 - np.searchsorted(rows, thresholds) / len(rows) for rows in (trusted, others)]
        room = sum(np.sqrt(np.log(40) / (2 * len(rows))) for rows in (trusted, others))  # for the chance in small samples
        best = np.argmin((above[1] + room) / above[0])
        bounds.append(above[1][best] / above[0][best])
    return float(np.clip(min(bounds), 1 / len(unlabelled), 1))


def train(docs: DataFrame, labels: DataFrame, most_rows: int = 6_000) -> QualityModel:
    """Learns from texts that labels (doc_id, quality) mark 1, and from docs as unlabelled text.

    Other labels aren't used: the share of good texts is estimated from both kinds. At most about most_rows texts
    of either kind are used, drawn by a hash of doc_id. Null labels and texts don't count. Raises ValueError
    without good texts, unless docs is empty: then there is nothing to score, and the model gives 0.5.
    """
    marked = labels.where("quality = 1 and doc_id is not null").select("doc_id")
    count, total = marked.count(), docs.count()
    if not total:
        width = features(pa.array([""])).shape[1]
        return QualityModel(np.zeros(width), np.ones(width), [np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.zeros(1)])
    if not count:
        raise ValueError("no text that is marked as good")
    draw = lambda n, seed: F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_003)) < 1_000_003 * most_rows / n
    # Bounded by most_rows, so it can go to every executor.
    trusted = F.broadcast(marked.where(draw(count, 1)).distinct())
    both = docs.where("text is not null").select("doc_id", "text").join(
        trusted.withColumn("good", F.lit(True)), "doc_id", "left").withColumn("drawn", F.coalesce(draw(total, 2), F.lit(False)))
    rows = both.where("good or drawn").select(F.coalesce("good", F.lit(False)).alias("good"), "drawn", "text").mapInArrow(
        _shapes, "good boolean, drawn boolean, shape array<double>").toArrow()
    shapes = np.array(rows["shape"].to_pylist())
    good, drawn = (rows[name].to_numpy() for name in ("good", "drawn"))
    if not good.any() or not drawn.any():
        raise ValueError("no text that is marked as good")
    order = np.lexsort(shapes.T)  # the same model wherever the rows come from
    trusted, unlabelled = shapes[order][good[order]], shapes[order][drawn[order]]
    mixed = np.random.default_rng(5)  # so that both halves of the estimate are alike
    if min(len(trusted), len(unlabelled)) < 2:
        return fit(trusted, unlabelled, 0.5)  # too few to estimate anything
    return fit(trusted, unlabelled, estimated_prior(mixed.permutation(trusted), mixed.permutation(unlabelled)))


def _shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        yield pa.RecordBatch.from_arrays(
            [batch["good"], batch["drawn"], pa.array(list(features(batch["text"])), pa.list_(pa.float64()))],
            ["good", "drawn", "shape"])


def score(docs: DataFrame, model: QualityModel, *more: Column) -> DataFrame:
    """Scores every whole text: doc_id, the columns `more` and score (0 to 1, higher is better).

    Null and empty texts are scored as texts without characters. Every input row gives one row; other columns
    are ignored.
    """
    chosen = docs.select("doc_id", *more, F.col("text").cast("string").alias("text"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema[:-1])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(model.scores(batch.column(batch.num_columns - 1)))],
                                             [*batch.schema.names[:-1], "score"])

    return chosen.mapInArrow(scored, kept + ", score double")
