"""Order-insensitive comparison of Spark results with DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math

import duckdb

LANDED = ["price_feed", "index_feed", "instrument_feed", "action_feed", "calendar_feed", "instrument_master",
          "action_events", "market_days", "run_ledger", "ready_status"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in LANDED:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con


def _norm(value, digits: int, column: str = ""):
    if value is None:
        return None
    if column == "raw_payload" and isinstance(value, str):
        # Payloads are compared as parsed JSON, not as bytes.
        return json.dumps(json.loads(value, parse_int=float), sort_keys=True)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) if abs(value) < 1e6 else float(f"{value:.12g}")
    if isinstance(value, decimal.Decimal):
        return _norm(float(value), digits)
    if isinstance(value, (dt.date, dt.datetime)):
        return value.isoformat()
    return value


def rows_of(records, columns, digits: int):
    out = [tuple(_norm(r[c], digits, c) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


# Run timestamps differ between the two sides by construction.
CLOCK_COLUMNS = {"ingested_at", "built_at", "created_at"}


def assert_same(spark_df, con, sql: str, digits: int = 6):
    columns = [c for c in spark_df.columns if c not in CLOCK_COLUMNS]
    got = rows_of([r.asDict() for r in spark_df.collect()], columns, digits)
    rel = con.sql(sql)
    names = rel.columns
    want = rows_of([dict(zip(names, r)) for r in rel.fetchall()], columns, digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[:3]}"
