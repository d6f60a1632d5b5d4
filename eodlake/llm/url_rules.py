"""URL filters from a sorted array of digests.

The rules' 64-bit xxhash keys lie sorted in a file that every worker maps into memory, so the workers of a
machine share one copy. All rules that could fit a url are looked up together by binary search, and the
stored rule text confirms each hit.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, functions as F

#: Rules that one list may hold; their file goes to every machine.
MOST_RULES = 50_000_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def write_rules(spark: SparkSession, rules: list[tuple[str, str]]) -> str:
    """Stores (rule, verdict) pairs for judge() and returns the name of the list.

    A rule is a host and the start of a path, such as `example.com/en/`; a verdict is allow or block. If a
    rule is given twice, block counts.
    """
    if len(rules) > MOST_RULES:
        raise ValueError(f"at most {MOST_RULES} rules fit one list")
    verdicts: dict[str, str] = {}
    for rule, verdict in rules:
        if "/" not in rule or verdict not in ("allow", "block"):
            raise ValueError(f"not a rule with host, path and verdict: {rule!r}, {verdict!r}")
        verdicts[rule] = "block" if "block" in (verdict, verdicts.get(rule)) else "allow"
    texts = sorted(verdicts, key=lambda rule: (xxhash.xxh64_intdigest(rule), rule))
    encoded = [text.encode() for text in texts]
    name = f"url-rules-{uuid.uuid4().hex}"
    folder = tempfile.mkdtemp(prefix="url-rules-")
    paths = sorted({len(text) - text.index("/") for text in texts})
    for part, array in {
        "keys": np.array([xxhash.xxh64_intdigest(text) for text in texts], np.uint64),
        "ends": np.cumsum([0, *map(len, encoded)], dtype=np.int64),
        "text": np.frombuffer(b"".join(encoded) or b"\0", np.uint8),
        "blocks": np.array([verdicts[text] == "block" for text in texts], bool),
        "paths": np.array(paths, np.int64),
    }.items():
        np.save(os.path.join(folder, f"{name}-{part}.npy"), array)
        spark.sparkContext.addFile(os.path.join(folder, f"{name}-{part}.npy"))  # Spark copies it to every machine
    return name


def judge(pages: DataFrame, rules: str) -> DataFrame:
    """Judges every url: page_id, host, path, rule and verdict.

    host follows the first `://`, with A-Z in lower case; path goes on to `?`, `#` or the end. Both are empty
    if url is null or has no `://`. A rule fits its host and all subdomains where the path starts with the
    rule's; the longest counts. Where none fits, rule is null and the url is allowed, for only listed urls
    are blocked. Every input row gives one row; other columns are ignored.
    """
    rest = F.expr("CASE WHEN instr(url, '://') > 0 THEN substring(url, instr(url, '://') + 3) ELSE '' END")
    parts = pages.select("page_id", F.coalesce(rest, F.lit("")).alias("rest")).select(
        "page_id", F.translate(F.regexp_extract("rest", r"^[^/?#]*", 0), UPPER, LOWER).alias("host"),
        F.regexp_extract("rest", r"^[^/?#]*([^?#]*)", 1).alias("path"))
    kind = pages.schema["page_id"].dataType.simpleString()
    return parts.mapInArrow(lambda batches: _judged(batches, rules),
                            f"page_id {kind}, host string, path string, rule string, verdict string")


def _judged(batches: Iterator[pa.RecordBatch], name: str) -> Iterator[pa.RecordBatch]:
    keys, ends, text, blocked, path_lengths = (
        np.load(SparkFiles.get(f"{name}-{part}.npy"), mmap_mode="r")
        for part in ("keys", "ends", "text", "blocks", "paths"))
    lengths = path_lengths.tolist()
    for batch in batches:
        urls, candidates = [], []
        for i, (host, path) in enumerate(zip(batch["host"].to_pylist(), batch["path"].to_pylist())):
            while host:
                found = [host + path[:n] for n in lengths if n <= len(path)]
                candidates += found
                urls += [i] * len(found)
                host = host.partition(".")[2]
        digests = np.array([xxhash.xxh64_intdigest(x) for x in candidates], np.uint64)
        best: list[tuple[int, str, bool] | None] = [None] * len(batch)
        first = np.searchsorted(keys, digests)
        hits = np.flatnonzero(keys[np.minimum(first, len(keys) - 1)] == digests) if len(keys) else []
        for hit in hits:
            at = first[hit]
            while at < len(keys) and keys[at] == digests[hit]:  # rules whose keys collide lie side by side
                rule = text[ends[at]:ends[at + 1]].tobytes().decode()
                if rule == candidates[hit] and (best[urls[hit]] is None or len(rule) > best[urls[hit]][0]):
                    best[urls[hit]] = len(rule), rule, bool(blocked[at])
                at += 1
        yield pa.RecordBatch.from_arrays([
            *batch.columns, pa.array([x and x[1] for x in best], pa.string()),
            pa.array(["block" if x and x[2] else "allow" for x in best], pa.string()),
        ], ["page_id", "host", "path", "rule", "verdict"])
