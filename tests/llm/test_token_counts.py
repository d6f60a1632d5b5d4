"""Token counts equal those of a plain search for the best split of each word."""

import random

import pyarrow as pa

from eodlake.llm.token_counts import Pieces, count_tokens, tokens_of_long_words, tokens_of_words

SCORES = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.5, "ba": -4.5, "▁a": -2.5, "aab": -5.0, "é": -4.0, "abab": -6.0}


def plain_count(word: str) -> int:
    data = word.encode()
    pieces = {piece.encode(): score for piece, score in SCORES.items()}
    best = [(0.0, 0)]
    for end in range(1, len(data) + 1):
        score, tokens = best[-1]
        options = [(score + min(SCORES.values()) - 10, tokens - 1)]
        for start in range(end):
            if data[start:end] in pieces:
                score, tokens = best[start]
                options.append((score + pieces[data[start:end]], tokens - 1))
        best.append(max(options))
    return -best[-1][1]


def test_words_match_plain_search():
    draw = random.Random(1)
    words = sorted({"▁" + "".join(draw.choices("aabbé漢", k=draw.randint(0, 12))) for _ in range(800)})
    draw.shuffle(words)
    assert tokens_of_words(pa.array(words), Pieces(SCORES)).tolist() == [plain_count(word) for word in words]


def test_long_words_are_split_whole(spark, monkeypatch):
    draw = random.Random(2)
    words = ["▁" + "".join(draw.choices("aabbé漢", k=size)) for size in (1, 5, 300, 2000, 7)] + ["▁" + "abab" * 200]
    expected = [plain_count(word) for word in words]
    docs = spark.createDataFrame([(i, word[1:]) for i, word in enumerate(words)], "doc_id long, text string")
    assert [row.n_tokens for row in count_tokens(docs, SCORES).sort("doc_id").collect()] == expected
    monkeypatch.setattr("eodlake.llm.token_counts.PLACES_TOGETHER", 100)
    assert tokens_of_long_words(pa.array(words), Pieces(SCORES)).tolist() == expected


def test_texts(spark):
    rows = [(1, "ab ab\n a", "x"), (2, None, "x"), (3, "", "x"), (4, "  \t", None), (1, "ab ab\n a", "x"),
            (None, "b" * 1000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    found = sorted(map(tuple, count_tokens(docs, SCORES).collect()), key=str)
    per_text = 2 * plain_count("▁ab") + plain_count("▁a")
    assert found == sorted([(1, 3, per_text), (1, 3, per_text), (2, 0, 0), (3, 0, 0), (4, 0, 0), (None, 1, 1001)], key=str)
    assert count_tokens(docs.limit(0), SCORES).count() == 0
