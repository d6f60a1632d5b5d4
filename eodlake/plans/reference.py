"""Reference SQL (DuckDB dialect) for the queries whose result plain SQL can state.

Each ``<query>.sql`` file beside this module computes the same rows as the job
of that name, over views named after the landed tables. A file may start with
``-- uses: a, b`` to build on the shared common table expressions in
``a.sql.part`` and ``b.sql.part`` (typed feed rows, classified events). Tests run
both sides and compare them.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_USES = re.compile(r"^--\s*uses:\s*(.+)$", re.MULTILINE)


def _compose(text: str) -> str:
    match = _USES.search(text)
    if not match:
        return text
    parts = [(_HERE / f"{name.strip()}.sql.part").read_text().strip() for name in match.group(1).split(",")]
    body = _USES.sub("", text, count=1).strip()
    lines = [line for line in body.splitlines() if not line.startswith("--")]
    body = "\n".join(lines).strip()
    joiner = "\n" if re.match(r"(?is)^SELECT\b", body) else ",\n"
    return "WITH " + ",\n".join(parts) + joiner + body


def reference_queries() -> dict[str, str]:
    return {p.stem: _compose(p.read_text()) for p in sorted(_HERE.glob("*.sql"))}
