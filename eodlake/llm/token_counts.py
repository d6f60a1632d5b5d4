"""Token counts under a unigram model, with the work on common word beginnings shared.

The distinct words of the texts stand in a trie. The best score of every beginning is computed once, at its
node, from the scores of the nodes above it; the count of tokens in the best split is stored where a word ends.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from eodlake.llm.texts import HashSums, blocks, gather, span_hashes, utf8, word_spans

#: Longer words (in bytes) are split one after another; few of them have common beginnings.
LONGEST_IN_TRIE = 256
#: Places of long words whose pieces are looked up together.
PLACES_TOGETHER = 1 << 18
FILTER_BITS = 20
WORD_START = "▁"


def piece_scores(model_file: str) -> dict[str, float]:
    """Log-probabilities of a SentencePiece vocabulary's pieces.

    Such a file lists pieces by falling frequency. Where it has ranks and not probabilities, frequencies are
    taken to fall as one by rank (Zipf's law).
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    total = math.log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
    return {piece: -math.log(rank) - total for rank, piece in enumerate(pieces, 1)}


class Pieces:
    """A vocabulary of pieces with their scores, looked up by hash.

    Bytes of characters that no piece covers count as tokens of their own, with a score below all pieces.
    """

    def __init__(self, scores: dict[str, float]) -> None:
        encoded = [piece.encode() for piece in scores]
        ends = np.cumsum([0, *map(len, encoded)])
        hashes = span_hashes(np.frombuffer(b"".join(encoded), np.uint8), ends[:-1], ends[1:])
        order = np.argsort(hashes)
        self.hashes, self.scores = hashes[order], np.array(list(scores.values()))[order]
        self.longest = max(map(len, encoded), default=1)
        self.single_byte = min(scores.values(), default=0.0) - 10
        self.seen = np.zeros(1 << FILTER_BITS, bool)
        self.seen[hashes >> np.uint64(64 - FILTER_BITS)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are pieces, and their scores."""
        maybe = np.flatnonzero(self.seen[hashes >> np.uint64(64 - FILTER_BITS)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self.hashes) - 1)
        right = self.hashes[at] == hashes[maybe]
        return maybe[right], self.scores[at[right]]


def tokens_of_words(words: pa.Array, pieces: Pieces) -> np.ndarray:
    """Tokens in the best split of each of the distinct words; of equally good splits, the one with the fewest.

    In sorted order, words with a common beginning follow each other and the trie's nodes are the places where
    a word first departs from the one before. All nodes of a depth are scored together.
    """
    order = pc.sort_indices(words)
    data, offsets = utf8(words.take(order))
    starts, lengths = offsets[:-1], np.diff(offsets)
    row = starts + np.arange(len(starts))  # where a word's scores begin; each has one more than it has bytes
    score = np.zeros(len(data) + len(starts) + 1)
    tokens = np.zeros(len(score), np.int32)
    common = np.ones(len(starts), bool)
    common[:1] = False
    sums = HashSums(data)
    live = np.arange(len(starts))
    for depth in range(1, int(lengths.max(initial=0)) + 1):
        live = live[lengths[live] >= depth]
        before = np.maximum(live - 1, 0)
        last = starts[live] + depth - 1
        common[live] &= (lengths[before] >= depth) & (data[last] == data[np.minimum(starts[before] + depth, len(data)) - 1])
        fresh = ~common[live]
        node = live[fresh]
        at = row[node] + depth
        best, count = score[at - 1] + pieces.single_byte, tokens[at - 1] + 1
        end = starts[node] + depth
        for size in range(1, min(depth, pieces.longest) + 1):
            hit, gain = pieces.find(sums.hashes(end - size, end))
            total, number = score[at[hit] - size] + gain, tokens[at[hit] - size] + 1
            better = (total > best[hit]) | (total == best[hit]) & (number < count[hit])
            best[hit[better]], count[hit[better]] = total[better], number[better]
        score[at], tokens[at] = best, count
        origin = live[np.maximum.accumulate(np.where(fresh, np.arange(len(live)), 0))]
        score[row[live] + depth] = score[row[origin] + depth]
        tokens[row[live] + depth] = tokens[row[origin] + depth]
    found = np.empty(len(starts), np.int64)
    found[order.to_numpy()] = tokens[row + lengths]
    return found


def tokens_of_long_words(words: pa.Array, pieces: Pieces) -> np.ndarray:
    """As tokens_of_words, for non-empty words of any length: only the scores that a piece can reach are kept."""
    data, offsets = utf8(words)
    sums = HashSums(data)
    scores, tokens = deque([0.0], pieces.longest), deque([0], pieces.longest)
    found = []
    for low in range(0, len(data), PLACES_TOGETHER):
        ends = np.arange(low, min(low + PLACES_TOGETHER, len(data))) + 1
        room = ends - offsets[np.searchsorted(offsets, ends) - 1]
        hits = []
        for size in range(1, pieces.longest + 1):
            fits = np.flatnonzero(room >= size)
            hit, gain = pieces.find(sums.hashes(ends[fits] - size, ends[fits]))
            hits.append((fits[hit], np.full(len(hit), size), gain))
        place, sizes, gains = map(np.concatenate, zip(*hits))
        order = np.argsort(place, kind="stable")
        bounds = np.searchsorted(place[order], np.arange(len(ends) + 1)).tolist()
        sizes, gains = sizes[order].tolist(), gains[order].tolist()
        for i, begins in enumerate((room == 1).tolist()):
            if begins:
                found.append(tokens[-1])
                scores.append(0.0)
                tokens.append(0)
            best, count = scores[-1] + pieces.single_byte, tokens[-1] + 1
            for k in range(bounds[i], bounds[i + 1]):
                total, number = scores[-sizes[k]] + gains[k], tokens[-sizes[k]] + 1
                if total > best or total == best and number < count:
                    best, count = total, number
            scores.append(best)
            tokens.append(count)
    return np.array([*found[1:], tokens[-1]], np.int64)


def count_tokens(docs: DataFrame, scores: dict[str, float]) -> DataFrame:
    """Counts the tokens of every whole text: doc_id, n_words and n_tokens.

    Words stand between ASCII white space and begin with the piece sign for a word start. Null, empty and blank
    texts have no tokens. Every input row gives one row; other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        lambda batches: _counted(batches, scores), f"doc_id {kind}, n_words long, n_tokens long")


def _counted(batches: Iterator[pa.RecordBatch], scores: dict[str, float]) -> Iterator[pa.RecordBatch]:
    pieces = Pieces(scores)
    for batch in blocks(batches, max_bytes=4_000_000):
        data, offsets = utf8(batch["text"])
        starts, ends = word_spans(data, offsets)
        lengths = ends - starts
        words = pa.LargeStringArray.from_buffers(
            len(starts), pa.py_buffer(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)),
            pa.py_buffer(data[gather(starts, lengths)])).dictionary_encode()
        marked = pc.binary_join_element_wise(WORD_START, words.dictionary.cast(pa.string()), "")
        by_word = _tokens(marked, pieces)
        first = np.searchsorted(starts, offsets)
        total = np.concatenate([[0], np.cumsum(by_word[words.indices.to_numpy()])])
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(np.diff(first)), pa.array(total[first[1:]] - total[first[:-1]])],
            ["doc_id", "n_words", "n_tokens"])


def _tokens(words: pa.Array, pieces: Pieces) -> np.ndarray:
    long = pc.binary_length(words).to_numpy(zero_copy_only=False) > LONGEST_IN_TRIE
    found = np.empty(len(words), np.int64)
    found[~long] = tokens_of_words(words.filter(pa.array(~long)), pieces)
    if long.any():
        found[long] = tokens_of_long_words(words.filter(pa.array(long)), pieces)
    return found
