"""License notices in texts, found by conditional compression.

A block of text that repeats a notice compresses far better when the compressor has that notice as its
dictionary. Notices are ranked by how much smaller they make a block; those that save bytes are confirmed word
by word, because short notices can save less than longer ones of similar wording. SPDX identifier lines can name
any license and are read as they stand.
"""

from __future__ import annotations

import difflib
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, functions as F

from eodlake.llm.texts import blocks


def gnu_notices() -> list[tuple[str, str]]:
    """The file headers of the GNU licenses, from where they no longer name the program, and their short notices."""
    headers = []
    for family, title, versions in (("GPL", "General", ("1", "2", "3")), ("LGPL", "Lesser General", ("2", "2.1", "3")),
                                    ("LGPL", "Library General", ("2",)), ("AGPL", "Affero General", ("1", "3"))):
        start = f"free software: you can redistribute it and/or modify it under the terms of the GNU {title} Public License"
        publisher = "as published by the Free Software Foundation"
        for version in versions:
            name = f"{family}-{version if '.' in version else version + '.0'}"
            headers += [
                (f"{name}-or-later", f"{start} {publisher}, either version {version} of the License, or (at your option) "
                                     "any later version."),
                (f"{name}-or-later", f"{start} {publisher}, either version {version}, or (at your option) any later version."),
                (f"{name}-only", f"{start} {publisher}, version {version}."),
                (f"{name}-only", f"{start} version {version} {publisher}."),
                (f"{name}-only", f"This work is licensed under the GNU {title} Public License, version {version}."),
                (f"{name}-only", f"GNU {title} Public License, version {version}"),
            ]
    return headers


#: Usual short notices by SPDX identifier.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    *gnu_notices(),
]
#: The BSD licenses begin alike; a clause after the common beginning tells which one it is.
LATER_CLAUSES = {"BSD-2-Clause": [("all advertising materials", "BSD-4-Clause"), ("neither the name", "BSD-3-Clause"),
                                  ("name of the author may not", "BSD-3-Clause")]}
CLAUSES_WITHIN = 2_000
#: Words that tell licenses apart, like any with a digit: none of them may differ.
TELLING = set("mit apache mozilla gnu general lesser library affero isc cc by by-sa by-nc by-nc-sa by-nd by-nc-nd either later".split())
OR_LATER = re.compile(r"[\s,;(]*or\b[^.;]{0,40}?\blater\b", re.IGNORECASE)
#: Every notice has one of these, so text without them needs no compression.
CUES = r"licen[sc]e|permission\s+is|permission\s+to\s+use|redistribution\s+and\s+use|public\s+domain"
#: Words that may differ, as a share of the notice's; rounded down.
MOST_CHANGED = 0.1
WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
_TERM = r"(?:\([ \t]*)*[A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9])?\+?(?:[ \t]*\))*"
#: An identifier line; its license is an identifier or an expression of several.
SPDX_LINE = re.compile(rf"(?i:SPDX-License-Identifier)[ \t]*:[ \t]*({_TERM}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_TERM})*)")


class NoticeFinder:
    """Compressors that know one notice each."""

    def __init__(self, notices: list[tuple[str, str]]) -> None:
        for name, notice in notices:
            if not re.search(CUES, notice, re.IGNORECASE):
                raise ValueError(f"no cue in the notice of {name}: {CUES}")
        self.names = [name for name, _ in notices]
        self.words = [WORD.findall(notice.lower()) for _, notice in notices]
        self.reach = max(len(notice) for _, notice in notices)
        self.plain = zstandard.ZstdCompressor(level=3)
        self.with_notice = [self._knowing(notice) for _, notice in notices]

    @staticmethod
    def _knowing(notice: str) -> zstandard.ZstdCompressor:
        return zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(
            notice.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))

    def find(self, text: str) -> Iterator[tuple[str, int, int, int, int]]:
        """(name, start, length, changed words, bytes saved) of each notice in the text, none overlapping."""
        done = 0
        for cue in re.finditer(CUES, text, re.IGNORECASE):
            if cue.start() < done:
                continue
            start = max(done, cue.start() - self.reach)
            block = text[start:cue.end() + self.reach]
            data = " ".join(block.lower().split()).encode(errors="replace")
            whole = len(self.plain.compress(data))
            line = SPDX_LINE.match(text, max(done, cue.start() - len("SPDX-")))
            if line:
                name = line[1]
                while name.endswith(")") and name.count(")") > name.count("("):
                    name = name[:-1].rstrip()
                done = line.start(1) + len(name)
                notice = text[line.start():done]
                yield name, line.start(), len(notice), 0, whole - len(self._knowing(notice).compress(data))
                continue
            saved = [whole - len(compressor.compress(data)) for compressor in self.with_notice]
            best = None
            for i in sorted((i for i, size in enumerate(saved) if size > 0), key=lambda i: -saved[i]):
                place = self._confirm(i, block, cue.start() - start)
                if place and (best is None or (place[2], -len(self.words[i])) < best[:2]):
                    best = place[2], -len(self.words[i]), i, place
            if best:
                _, _, i, (first, last, changed) = best
                done = start + last
                yield _full_name(self.names[i], text[done:done + CLAUSES_WITHIN]), start + first, last - first, changed, saved[i]

    def _confirm(self, i: int, block: str, cue: int) -> tuple[int, int, int] | None:
        """Bounds of the notice around the cue and the number of words that differ, if they are few."""
        words = list(WORD.finditer(block))
        near = [n for n, word in enumerate(words) if word.end() > cue]
        wanted = self.words[i]
        if not near:
            return None
        low = max(0, near[0] - len(wanted) - 1)
        part = words[low:near[0] + len(wanted) + 1]
        found = [word[0].lower() for word in part]
        runs = [run for run in difflib.SequenceMatcher(None, wanted, found, autojunk=False).get_matching_blocks() if run.size]
        if not runs:
            return None
        first, last = runs[0].b, runs[-1].b + runs[-1].size
        same = sum(run.size for run in runs)
        differing = Counter(wanted) - (kept := Counter(word for run in runs for word in wanted[run.a:run.a + run.size]))
        differing += Counter(found[first:last]) - kept
        if any(word in TELLING or any(map(str.isdecimal, word)) for word in differing):
            return None
        changed = max(len(wanted), last - first) - same
        return (part[first].start(), part[last - 1].end(), changed) if changed <= MOST_CHANGED * len(wanted) else None


def _full_name(name: str, following: str) -> str:
    """The license that a notice names, given the text after it."""
    if name.endswith("-only") and OR_LATER.match(following):
        return name.removesuffix("-only") + "-or-later"
    clauses = " ".join(WORD.findall(following.lower())).partition("redistribution and use in source and binary forms with")[0]
    return next((other for clause, other in LATER_CLAUSES.get(name, []) if clause in clauses), name)


def license_notices(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """Finds license notices in whole texts, whatever their case, spacing and line breaks.

    Returns doc_id, license, start and length (characters), changed_words and bytes_saved: one row for each
    place where a notice stands with at most a tenth of its words changed (but none that names a license or version), and one for each SPDX identifier line,
    whose license is the expression in it. Null and empty texts have none.
    Repeated rows give repeated results; other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        lambda batches: _found(batches, notices),
        f"doc_id {kind}, license string, start int, length int, changed_words int, bytes_saved int")


def _found(batches: Iterator[pa.RecordBatch], notices: list[tuple[str, str]]) -> Iterator[pa.RecordBatch]:
    finder = NoticeFinder(notices)
    names = ["license", "start", "length", "changed_words", "bytes_saved"]
    for batch in blocks(batches):
        batch = batch.filter(pc.fill_null(pc.match_substring_regex(batch["text"], CUES, ignore_case=True), False))
        found = [(i, *notice) for i, text in enumerate(batch["text"].to_pylist()) for notice in finder.find(text)]
        columns = list(zip(*found)) or [()] * 6
        yield pa.RecordBatch.from_arrays([
            batch["doc_id"].take(pa.array(columns[0], pa.int64())), pa.array(columns[1], pa.string()),
            *(pa.array(column, pa.int32()) for column in columns[2:])], ["doc_id", *names])
