"""Corpus operators against brute force and exact round trips, on small rows that include odd ones."""

import hashlib
import os
import random
import re
import zlib

import duckdb
import pyarrow as pa
import pytest

from eodlake.llm import edit_fingerprints, language, near_duplicates, quality, queries, repeats, url_rules
from eodlake.llm.components import connected
from eodlake.llm.contamination import contained_items, without_items
from eodlake.llm.licenses import NOTICES, NoticeFinder, license_notices
from eodlake.llm.packing import pack_documents, plan

WORDS = "sun moon river stone cloud tree bird wind salt fire été straße niño lake field road ship night".split()
FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
SCHEMA = "doc_id long, text string, score string, kept string"


def prose(draw, count):
    return " ".join(draw.choice(WORDS) + str(draw.randint(0, 30)) for _ in range(count))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, and null, blank, short and long texts, all made up for the test."""
    draw = random.Random(4)
    base = prose(draw, 120)
    words = base.split()
    near = [" ".join("other" if i in draw.sample(range(120), k) else word for i, word in enumerate(words))
            for k in (1, 2, 3, 5, 8, 12)]
    passage = prose(draw, 30)
    shared = [f"{prose(draw, 20)} {passage} {prose(draw, 15)}" for _ in range(6)]
    odd = [None, "", " \n\t ", "one", "one two", "one two", "ab" * 3000, prose(draw, 6000)]
    return dict(enumerate([base, base, base.upper(), *near, *shared, *odd, *(prose(draw, 40) for _ in range(10))], 10))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, text, "x", None) for i, text in texts.items()], SCHEMA)


def shingle_set(text, width):
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(str.maketrans(upper, upper.lower())))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize("width", [4, 5])
def test_near_duplicates_are_those_of_all_pairs(docs, texts, width):
    sets = {i: shingle_set(text, width) for i, text in texts.items()}
    component = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]):
                old, new = sorted((component[a], component[b]), reverse=True)
                component = {i: new if c == old else c for i, c in component.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs, width).collect()}
    assert found == {i: (len(sets[i]), component[i], component[i] == i) for i in sets}


def test_links_that_the_first_comparisons_miss_are_found(spark):
    """A chain of texts, each like the next alone, in which no text is like all others."""
    draw = random.Random(8)
    words = [f"w{i}" for i in range(300)]
    chain = [" ".join(words[i * 8:i * 8 + 150]) for i in range(12)]
    draw.shuffle(chain)
    docs = spark.createDataFrame(list(enumerate(chain)), "doc_id long, text string")
    assert {r.component_id for r in near_duplicates.near_duplicates(docs, 5).collect()} == {0}


def test_components(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 50), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected(links).collect()}
    assert found == {i: 0 for i in range(41)} | {50: 50, 100: 50}
    assert connected(links.limit(0)).count() == 0


@pytest.mark.parametrize("crowded", [1, 256])
def test_repeats_are_those_of_all_stretches(docs, texts, crowded, monkeypatch):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    seen, wanted = set(), {}
    for i, text in texts.items():
        data = (text or "").encode()
        covered = {at + k for at in range(len(data) - 49) if data[at:at + 50] in seen for k in range(50)}
        seen |= {data[at:at + 50] for at in range(len(data) - 49)}
        wanted[i] = bytes(byte for at, byte in enumerate(data) if at not in covered)
    found = repeats.without_repeats(docs).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == wanted
    for r in found:
        data = (texts[r.doc_id] or "").encode()
        assert r.n_kept == len(data) - sum(span.end - span.start for span in r.spans)


def test_long_texts_have_the_same_slices_in_windows(monkeypatch):
    draw = random.Random(6)
    text = prose(draw, 900) + "ab" * 4000 + prose(draw, 300) + "z" * 3000
    found = {}
    for size in (2_500, 10**6):
        monkeypatch.setattr(repeats, "WINDOW_BYTES", size)
        parts = list(repeats._stretches(pa.array([text.encode()], pa.large_binary()), 50))
        found[size] = [(x.skipped + int(x.starts[at]), int(bucket), int(part)) for x in parts
                       for at, bucket, part in zip(x.first, x.buckets[x.first], x.slices)]
    assert found[2_500] == found[10**6] and len(parts) == 1


def test_packing_is_an_exact_round_trip(docs, texts):
    import numpy as np
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    sequences = {}
    for r in pack_documents(docs, queries.tokenizer_file(), capacity=512).collect():
        ids = np.array([*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 1], "<u4")
        assert r.start == 512 * r.piece and r.length == len(ids[r.start:r.start + 512])
        assert r.ids_crc32 == zlib.crc32(ids[r.start:r.start + 512].tobytes())
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        ends = [0, *(offset + length for offset, length in sorted(places))]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 512


def test_plan_uses_every_piece_once():
    counts = {10: 1, 7: 3, 5: 2, 3: 4, 1: 5}
    planned = plan(counts, 10)
    used = {length: sum(times * chosen.get(length, 0) for times, chosen in planned) for length in counts}
    assert used == counts
    assert sum(times for times, _ in planned) == 6  # 58 tokens need no more
    assert plan({}, 10) == []


def test_contained_items_are_those_of_full_sets(spark, docs, texts):
    draw = random.Random(5)
    long_text = texts[max(texts, key=lambda i: len(texts[i] or "") if "ab" * 9 not in (texts[i] or "") else 0)].split()
    items = [" ".join(long_text[at:at + size]) for at, size in ((5, 9), (700, 35), (3000, 130), (5990, 10))]
    items += [prose(draw, 30), None, "", "one two", texts[10]]
    table = spark.createDataFrame([(i, text, "x") for i, text in enumerate(items)], "item_id long, text string, doc_id string")
    sets = {i: shingle_set(text, 5) for i, text in texts.items()}
    wanted = {(i, j) for i in sets for j, item in enumerate(items) if (s := shingle_set(item, 5))
              and 100 * len(s & sets[i]) >= 80 * len(s)}
    assert {(r.doc_id, r.item_id) for r in contained_items(docs, table).collect()} == wanted
    clean = without_items(docs, table)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == set(texts) - {i for i, _ in wanted}
    assert without_items(docs, table.limit(0)).count() == len(texts)


def test_very_short_items_are_found_anywhere(spark):
    draw = random.Random(9)
    words = [f"w{i}" for i in range(6000)]
    draw.shuffle(words)
    texts = {i: " ".join(words[i * 300:i * 300 + 300]) for i in range(20)} | {20: "", 21: None, 22: "w1", 23: f"{words[0]} {words[1]}"}
    items = [" ".join(words[at:at + size]) for size in range(1, 11) for at in (0, 290, *draw.sample(range(5990), 60))]
    items += [items[0], f"{words[0]} {words[2]}", f"{words[0]} {words[1]} {words[2]} {words[3]} {words[4]} {words[6]}", "w1 w1"]
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = [(r.doc_id, r.item_id) for r in contained_items(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()]
    sets = {(i, width): shingle_set(text, width) for i, text in texts.items() for width in range(1, 6)}
    wanted = set()
    for j, item in enumerate(items):
        width = min(5, len(item.split()))
        parts = shingle_set(item, width)
        wanted |= {(i, j) for i in texts if 100 * len(parts & sets[i, width]) >= 80 * len(parts)}
    assert len(found) == len(set(found)) and set(found) == wanted and len(wanted) > 550


def test_fingerprints(docs, texts):
    found = {r.doc_id: r for r in edit_fingerprints.fingerprints(docs).collect()}
    ids = sorted(texts, reverse=True)
    for i, following in zip(ids, [*ids[1:], ids[0]]):
        text, third = texts[i] or "", len(texts[i] or "") // 3
        changed = text[:len(text) - third] + (texts[following] or "")[:third]
        assert found[i].edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
        assert found[i].n_chars == len(text)
        assert (found[i].near_next == 1) == (found[i].fingerprint == found[following].fingerprint)
    assert found[10].fingerprint == found[11].fingerprint != found[20].fingerprint


def test_usual_file_headers():
    """Headers as source files have them, around names that are made up for the test."""
    gnu = ("# This file is part of Tidewater.\n#\n# Tidewater is free software{} you can redistribute it and/or modify\n"
           "# it under the terms of the GNU {} as published by\n# the Free Software Foundation{}\n#\n"
           "# Tidewater is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY.")
    later = "{} either version {} of the License, or\n# (at your option) any later version."
    isc = ("/*\n * Copyright (c) 2020 A. Writer\n *\n * Permission to use, copy, modify, and distribute this software for any\n"
           " * purpose with or without fee is hereby granted, provided that the above\n"
           " * copyright notice and this permission notice appear in all copies.\n */")
    finder = NoticeFinder(NOTICES)
    for text, names in [
        (gnu.format(":", "General Public License", later.format(",", 3)), ["GPL-3.0-or-later"]),
        (gnu.format(";", "General Public License", later.format(";", 2)), ["GPL-2.0-or-later"]),
        (gnu.format(";", "General Public License", "; either version 2, or (at your option)\n# any later version."),
         ["GPL-2.0-or-later"]),
        (gnu.format(";", "General Public License version 2", "."), ["GPL-2.0-only"]),
        (gnu.format(":", "General Public License", ", version 3."), ["GPL-3.0-only"]),
        (gnu.format(";", "Lesser General Public\n# License", later.format(";", 2.1)), ["LGPL-2.1-or-later"]),
        (gnu.format(":", "Affero General Public License", later.format(",", 3)), ["AGPL-3.0-or-later"]),
        (isc, ["ISC"]),
        ("// SPDX-License-Identifier: BSD-2-Clause\nint a;", ["BSD-2-Clause"]),
        ("/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR MIT */",
         ["(GPL-2.0-only WITH Linux-syscall-note) OR MIT"]),
        ("(spdx-license-identifier: Zlib). " + isc, ["Zlib", "ISC"]),
        ("You can redistribute the chairs under the terms of your license to host.", []),
    ]:
        found = list(finder.find(text))
        assert [name for name, *_ in found] == names, text
        assert all(saved > 0 for *_, saved in found)


def test_names_versions_and_clauses_are_told_apart():
    bsd = ("Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that the "
           "following conditions\n * are met:\n * 1. Redistributions of source code must retain the above copyright notice.\n"
           " * 2. Redistributions in binary form must reproduce the above copyright notice.\n")
    third = " * 3. Neither the name of the holder nor the names of its\n *    contributors may be used to endorse products.\n"
    finder = NoticeFinder(NOTICES)
    cases = [(bsd, ["BSD-2-Clause"]), (bsd + third, ["BSD-3-Clause"]), (bsd + bsd + third, ["BSD-2-Clause", "BSD-3-Clause"]),
             (bsd + " * 3. All advertising materials mentioning features must say so.\n" + third, ["BSD-4-Clause"]),
             ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
             ("Licensed under CC BY-ND 4.0.", []), ("Licensed under the Apache License, Version 1.1.", [])]
    for family, title, versions in (("GPL", "General", "123"), ("LGPL", "Lesser General", ("2.1", "3")), ("AGPL", "Affero General", "13")):
        for version in versions:
            name = f"{family}-{version if '.' in version else version + '.0'}"
            for start in ("", "This work is licensed under the ", "It comes under the "):
                text = f"{start}GNU {title} Public License, version {version}"
                cases += [(text, [f"{name}-only"]), (f"{text}, or (at your option) any later version.", [f"{name}-or-later"])]
    cases.append(("GNU General Public License, version 4", []))
    for text, names in cases:
        assert [name for name, *_ in finder.find(text)] == names, text


def test_notices_are_those_of_a_plain_comparison_of_words():
    """Every notice stands in made-up prose, as it is or with one word changed."""
    draw = random.Random(9)
    finder = NoticeFinder(NOTICES)
    for name, notice in NOTICES:
        words = notice.split()
        for changed in (None, draw.randrange(len(words))):
            text = [*words[:changed], "other", *words[changed + 1:]] if changed is not None else words
            found = list(finder.find(f"{prose(draw, 30)}.\n{'  '.join(text)}\n{prose(draw, 30)}"))
            plain = {other for other, wanted in NOTICES
                     if f" {' '.join(wanted.lower().rstrip('.').split())} " in f" {' '.join(text).lower().rstrip('.')} "}
            if changed is None:
                assert [x[0] for x in found] == [name] and found[0][3] == 0 and name in plain
            else:
                version = lambda license: license.removesuffix("-only").removesuffix("-or-later")
                assert {version(x[0]) for x in found} <= {version(x) for x in plain | {name}}


def test_licenses(spark):
    rows = [(1, "Text.\nLicensed under  the\nApache License, Version 2.0. More text"), (2, "the license of a poet"),
            (3, None), (4, ""), (5, "RELEASED UNDER THE MIT LICENSE."), (6, "This work is licensed under the GNU "
             "General Public License, version 3. Licensed under CC BY-NC 4.0."), (1, "x"),
            # Made-up prose in which longer notices save more bytes than the one that is there.
            (7, "Anwhin erheeror fromanshstha thedtior the edaten to the restnt haonon erre.\n"
                "Licensed under the Apache License, Version 2.0.")]
    found = license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license, r.changed_words) for r in found) == [
        (1, "Apache-2.0", 0), (5, "MIT", 0), (6, "CC-BY-NC-4.0", 0), (6, "GPL-3.0-only", 0),
        (7, "Apache-2.0", 0)]


def test_url_verdicts_equal_reference_sql(spark):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT * FROM '{FOLDER}/pages.parquet'")
    with open(os.path.join(os.path.dirname(url_rules.__file__), "url_rules.sql"), encoding="utf-8") as sql:
        wanted = con.sql(sql.read()).fetchall()
    found = queries.url_verdicts(spark, FOLDER).select("page_id", "host", "path", "rule", "verdict").collect()
    assert sorted(map(tuple, found)) == sorted(wanted)
    odd = spark.createDataFrame([(1, None), (2, "no scheme"), (3, "x://A.Example.COM/en/é?q"), (4, "x://notexample.com/en/")],
                                "page_id long, url string")
    rules = url_rules.write_rules(spark, queries.URL_RULES)
    assert [(r.host, r.rule, r.verdict) for r in url_rules.judge(odd, rules).orderBy("page_id").collect()] == [
        ("", None, "allow"), ("", None, "allow"), ("a.example.com", "example.com/en/", "block"),
        ("notexample.com", "com/", "allow")]


def test_languages_and_quality_of_held_out_texts(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    found = queries.languages(spark, folder).where("held_out").join(docs, "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in found) >= 0.98 * len(found)
    scored = queries.text_quality(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.quality for r in scored) >= 0.9 * len(scored)


@pytest.mark.parametrize("share", [0.1, 0.5, 0.9])
def test_the_share_of_good_texts_is_estimated(share):
    import numpy as np

    draw = np.random.default_rng(1)
    rows = lambda count, centre: draw.normal(centre, 1, (count, 4))
    mixed = draw.permutation(np.concatenate([rows(int(4000 * share), 1.5), rows(4000 - int(4000 * share), -1.5)]))
    assert abs(quality.estimated_prior(rows(2000, 1.5), mixed) - share) < 0.05


def test_languages_and_quality_of_odd_texts(spark, docs):
    train = spark.createDataFrame([("en", "the cat and the dog"), ("fr", "le chat et la souris"), (None, "x"), ("en", None)],
                                  "lang string, text string")
    found = {r.doc_id: r for r in language.identify(docs, language.train(train)).collect()}
    assert {r.lang_pred for r in found.values()} <= {"en", "fr", "und"}
    assert all(0 <= r.score <= 1 for r in found.values())
    assert {r.lang_pred for r in language.identify(docs, language.train(train.limit(0))).collect()} == {"und"}
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) AS quality")
    assert quality.score(docs.limit(0), quality.train(docs.limit(0), labels)).count() == 0
    assert all(0 <= r.score <= 1 for r in quality.score(docs, quality.train(docs, labels)).collect())
