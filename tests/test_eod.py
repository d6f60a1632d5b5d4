"""The end-of-day build stops at the first failed stage and a rerun on the same store changes no published row."""

import datetime as dt

from eodlake.plans import eod
from eodlake.plans.pipeline import STORED_TABLES, Pipeline
from eodlake.sources.store import Store
from eodlake.sources.tables import Tables
from tests.compare import rows_of
from tests.conftest import data_folder

DAY = dt.date(2025, 6, 2)
RUN_TS = dt.datetime(2026, 1, 1, 18, 0)


def _published(p: Pipeline):
    bars = p.raw_bars().drop("ingested_at")
    master = p.master().drop("created_at")
    return (rows_of([r.asDict() for r in bars.collect()], bars.columns, 6),
            rows_of([r.asDict() for r in master.collect()], master.columns, 6))


def test_run_date_stops_at_failure_and_reruns_idempotently(spark):
    folder = data_folder("sf0.001")
    tables = Tables(spark, folder)
    store = Store(spark, base={n: getattr(tables, n) for n in STORED_TABLES})
    first = eod.eod_run_date(spark, folder, DAY, run_ts=RUN_TS, store=store).orderBy("stage_no").collect()
    statuses = [r["status"] for r in first]
    assert [r["stage_no"] for r in first] == list(range(1, len(first) + 1))
    assert "FAILED" not in statuses[:-1]
    assert {r["overall"] for r in first} == {"FAILED" if "FAILED" in statuses else
                                             ("WARNING" if "WARNING" in statuses else "SUCCESS")}
    assert {r["total_rows"] for r in first} == {sum(r["row_count"] for r in first)}
    p = Pipeline(spark, folder, store=store, run_ts=RUN_TS)
    before = _published(p)
    second = eod.eod_run_date(spark, folder, DAY, run_ts=RUN_TS, store=store).orderBy("stage_no").collect()
    assert [(r["job_name"], r["status"]) for r in second] == [(r["job_name"], r["status"]) for r in first]
    assert _published(p) == before
