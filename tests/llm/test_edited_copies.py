"""Edited copies are found wherever they stand, and only those within the distance. All texts are made up."""

import random

import pytest

from eodlake.llm import edited_copies

LETTERS = "abcdefghijklmnopqrstuvwxyz     é漢"


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edit(draw, text, times):
    for _ in range(times):
        at = draw.randrange(len(text))
        text = text[:at] + draw.choice(["", draw.choice(LETTERS), text[at] + draw.choice(LETTERS)]) + text[at + 1:]
    return text


def test_distance_equals_plain_table():
    draw = random.Random(3)
    for _ in range(300):
        a = "".join(draw.choices("abc漢", k=draw.randint(8, 30)))
        b = edit(draw, a, draw.randint(0, 6)) if draw.random() < 0.7 else "".join(draw.choices("abc", k=draw.randint(0, 30)))
        exact = distance(a, b)
        assert edited_copies.within(a, b, exact) and not edited_copies.within(a, b, exact - 1)


@pytest.mark.parametrize("small", [8, 1])
def test_groups(spark, monkeypatch, small):
    monkeypatch.setattr(edited_copies, "SMALL_GROUP", small)
    draw = random.Random(5)
    bases = ["".join(draw.choices(LETTERS, k=size)) for size in (600, 900, 400)]
    # The second family has a far relative, which shares half of its text.
    texts = [edit(draw, base, 6) for _ in range(12) for base in bases] + [bases[1][:450] + bases[0][:450], bases[0], bases[0]]
    family = [i % 3 for i in range(36)] + [36, 0, 0]
    rows = [*enumerate(texts), (50, None), (51, ""), (None, bases[2])]
    found = {r.doc_id: r for r in edited_copies.edited_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(found) == len(rows)
    assert [found[i].component_id for i in range(len(texts))] == family
    assert (found[50].component_id, found[51].component_id, found[None].component_id) == (50, 51, None)
    assert sum(r.kept for r in found.values()) == 4 + 3


def test_representative_leaves_no_link_open(spark):
    """Two pairs meet in one group whose representative is like neither."""
    draw = random.Random(6)
    one, two, other = ("".join(draw.choices(LETTERS, k=500)) for _ in range(3))
    bodies = spark.createDataFrame([(1, other), (2, one), (3, edit(draw, one, 5)), (4, two), (5, edit(draw, two, 5)),
                                    (6, "ab" * 250), (7, "ab" * 249 + "cd")], "head long, text string")
    large = bodies.selectExpr("7L as key", "head", "cast(length(text) as long) as n")
    none = spark.createDataFrame([], "node long, component long")
    links = edited_copies._links_between(large, none, bodies, 5)
    assert sorted(map(tuple, links.collect())) == [(2, 3), (4, 5), (6, 7)]
