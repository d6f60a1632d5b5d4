"""Token ids of whole texts by a public tokenizer, with its work on repeated words done once."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa

from eodlake.llm.texts import LOWER, gather, utf8, word_spans

#: Number of known words at which the table starts anew, to bound a worker's memory.
KNOWN_WORDS = 800_000
WORDS_PER_CALL = 500
LATIN_WORD = re.compile("[a-zà-öø-ÿ]+")


def _classes() -> np.ndarray:
    """Kinds of bytes: 1 letter, 2 digit, 3 other ASCII, 4 anything that a neighbour may change."""
    kinds = np.full(256, 4, np.uint8)
    kinds[:128] = 3
    kinds[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1)]] = 1
    kinds[ord("0"):ord("9") + 1] = 2
    kinds[[ord("'"), ord("<"), *range(0x1C, 0x20)]] = 4  # contractions, special tokens, separators
    return kinds


KINDS = _classes()


def runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text with plain words lower-cased, and the bounds of runs that can be encoded one by one.

    Between white space, a chunk of Latin letters, digits and ASCII punctuation is cut where those change;
    any other chunk stays whole and as written.
    """
    starts, ends = word_spans(data, offsets)
    kinds = KINDS[data]
    first = np.flatnonzero(data[:-1] == 0xC3)  # the letters U+00C0 to U+00FF, but for two signs
    first = first[(data[first + 1] != 0x97) & (data[first + 1] != 0xB7)]
    kinds[first] = kinds[first + 1] = 1
    if not len(starts):
        return data, starts, ends
    lengths = ends - starts
    plain = np.maximum.reduceat(np.append(kinds, np.uint8(0)), np.stack([starts, ends], 1).ravel())[::2] < 4
    lowered = LOWER[data]
    capital = first[data[first + 1] < 0x9F] + 1
    lowered[capital] += 0x20
    odd = gather(starts[~plain], lengths[~plain])
    lowered[odd] = data[odd]
    kinds[odd] = 4
    cuts = np.zeros(len(data) + 1, bool)
    cuts[1:-1] = kinds[1:] != kinds[:-1]
    spaces = np.ones(len(data) + 1, bool)
    spaces[gather(starts, lengths)] = False
    cuts[spaces] = False
    cuts[starts] = True
    starts = np.flatnonzero(cuts)
    stops = np.empty_like(starts)
    stops[:-1] = starts[1:]
    stops[-1] = ends[-1]
    chunk_ends = ends[np.searchsorted(ends, starts, "right")]
    return lowered, starts, np.minimum(stops, chunk_ends)


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file; a worker process keeps it, and the words it knows, from task to task."""
    return WordTokenizer(path)


class WordTokenizer:
    """Encodes texts with a lower-casing tokenizer that splits at white space and between letters, digits and the rest.

    Each distinct word is encoded once and kept in a table of bounded size. The ids are those of encoding the
    whole text, because normalisation and splitting of such a tokenizer look at no other run.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and the index of each text's first id (and the end); null is empty."""
        data, offsets = utf8(texts)
        data, starts, ends = runs(data, offsets)
        lengths = ends - starts
        words = pa.LargeStringArray.from_buffers(
            len(starts), pa.py_buffer(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)),
            pa.py_buffer(data[gather(starts, lengths)])).dictionary_encode()
        which = words.indices.to_numpy()
        distinct = self._ids(words.dictionary.to_pylist())
        sizes = np.fromiter(map(len, distinct), np.int64, len(distinct)) // 4
        at = np.cumsum(sizes) - sizes
        ids = np.frombuffer(b"".join(distinct), "<u4")[gather(at[which], sizes[which])]
        before = np.concatenate([[0], np.cumsum(sizes[which])]).astype(np.int64)
        return ids, before[np.searchsorted(starts, offsets)]

    def _ids(self, words: list[str]) -> list[bytes]:
        known = self.known
        if len(known) > KNOWN_WORDS:
            known.clear()
        new = [word for word in words if word not in known]
        latin = [word for word in new if LATIN_WORD.fullmatch(word)]
        parts = [latin[start:start + WORDS_PER_CALL] for start in range(0, len(latin), WORDS_PER_CALL)]
        joined = self.tokenizer.encode_batch_fast([" ".join(part) for part in parts], add_special_tokens=False)
        for part, found in zip(parts, joined):
            ids = np.array(found.ids, "<u4")
            ends = ((np.flatnonzero(self.ends_word[ids]) + 1) * 4).tolist()
            data = ids.tobytes()
            known.update(zip(part, (data[a:b] for a, b in zip([0, *ends], ends)), strict=True))
        other = [word for word in new if word not in known]
        for word, found in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False)):
            known[word] = np.array(found.ids, "<u4").tobytes()
        found = [known[word] for word in words]
        for word in new:
            if len(word) > 40:  # rare, and may be long
                del known[word]
        return found
