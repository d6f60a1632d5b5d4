"""The end-of-day build: ten stages per date, stopping at the first failure.

Each stage is one of the :class:`~eodlake.plans.pipeline.Pipeline` jobs run for
the date; its outcome is the run row it appends to the ledger. Dates run in
ascending order over one store, so stored and derived tables carry over, and a
rerun resumes from the first date that did not finish.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eodlake.functions.dates import as_date, date_frame
from eodlake.operators.ledger import DAILY_STAGES, rollup_outcomes
from eodlake.plans.pipeline import Pipeline

OUTCOME_SCHEMA = ("target_date date, stage_no int, job_name string, data_domain string, status string, "
                  "row_count long")


def _stage_calls(p: Pipeline, day):
    one = date_frame(p.spark, day, day)
    return [
        lambda: p.sync_market_calendar(day, day),
        lambda: p.sync_instrument_master(day),
        lambda: p.ingest_daily_price_raw(day, day),
        lambda: p.ingest_index_daily(day, day),
        lambda: p.validate_daily_market_data(one),
        lambda: p.build_price_adjustment_factor(one),
        lambda: p.build_daily_price_adjusted(one),
        lambda: p.build_universe_snapshot(one),
        lambda: p.build_feature_snapshot(one),
        lambda: p.update_research_ready_status(one),
    ]


def _outcome(p: Pipeline, day, stage_no: int) -> tuple:
    job, domain = DAILY_STAGES[stage_no - 1]
    row = (p.last_runs.where((F.col("job_name") == job) & (F.col("target_date") == F.lit(as_date(day))))
           .select("status", "row_count").first())
    status, count = (row["status"], row["row_count"]) if row is not None else ("FAILED", 0)
    return as_date(day), stage_no, job, domain, status, int(count or 0)


def run_stages_for_date(p: Pipeline, day) -> list[tuple]:
    """Run the ten stages for one date; stop after the first FAILED one. Returns the outcomes."""
    outcomes = []
    for stage_no, call in enumerate(_stage_calls(p, day), start=1):
        call()
        outcome = _outcome(p, day, stage_no)
        outcomes.append(outcome)
        if outcome[4] == "FAILED":
            break
    return outcomes


def _with_rollup(spark: SparkSession, outcomes: list[tuple]) -> DataFrame:
    df = spark.createDataFrame(outcomes, OUTCOME_SCHEMA)
    summary = rollup_outcomes(df).select("status", "total_rows")
    return (df.crossJoin(summary.select(F.col("status").alias("overall"), "total_rows"))
            .select("target_date", "stage_no", "job_name", "data_domain", "status", "row_count", "overall",
                    "total_rows"))


def eod_run_date(spark: SparkSession, folder: str, day, run_ts=None, store=None) -> DataFrame:
    """The ten stages for one date from the feeds requested for it.

    Price and index rows are those requested on the date; calendar and
    instrument rows those requested on or before it.
    """
    base = Pipeline(spark, folder, store=store, run_ts=run_ts)
    d = F.lit(as_date(day))
    feeds = {
        "price_feed": base.tables.price_feed.where(F.col("requested_date") == d),
        "index_feed": base.tables.index_feed.where(F.col("requested_date") == d),
        "calendar_feed": base.tables.calendar_feed.where(F.col("requested_date") <= d),
        "instrument_feed": base.tables.instrument_feed.where(F.col("requested_date") <= d),
    }
    p = Pipeline(spark, folder, store=base.store, run_ts=base.run_ts, feeds=feeds)
    outcomes = run_stages_for_date(p, day)
    return _with_rollup(spark, outcomes).select(
        "stage_no", "job_name", "data_domain", "target_date", "status", "row_count", "overall", "total_rows")


def eod_catchup(spark: SparkSession, folder: str, dates: list, run_ts=None, store=None) -> DataFrame:
    """Run the build over dates in order, stopping after the first date with a FAILED stage.

    Price and index rows are those requested on any date processed so far. They
    are typed once for all dates, and each stage reads only what its date needs, so
    the work grows in line with the dates. With a ``store`` that already holds runs,
    dates whose readiness stage finished are skipped, so a rerun resumes from the
    first failed or unprocessed date.
    """
    base = Pipeline(spark, folder, store=store, run_ts=run_ts)
    typed = base.typed_feeds()
    ordered = sorted({as_date(d) for d in dates})
    finished = _finished_dates(base)
    outcomes: list[tuple] = []
    processed: list = [d for d in ordered if d in finished]
    for day in ordered:
        if day in finished:
            continue
        processed.append(day)
        on_processed_day, by_then = F.col("requested_date").isin(processed), F.col("requested_date") <= F.lit(day)
        known = {name: rows.where(on_processed_day if name.startswith("normalized") else by_then) for name, rows in typed.items()}
        p = Pipeline(spark, folder, store=base.store, run_ts=base.run_ts, typed=known,
                     feeds={"instrument_feed": base.tables.instrument_feed.where(by_then)})
        day_outcomes = run_stages_for_date(p, day)
        outcomes.extend(day_outcomes)
        if any(o[4] == "FAILED" for o in day_outcomes):
            break
    if not outcomes:
        return spark.createDataFrame([], OUTCOME_SCHEMA + ", overall string, total_rows long")
    return _with_rollup(spark, outcomes)


def _finished_dates(p: Pipeline) -> set:
    appended = p.store.read_partitions("run_ledger_appends", p.store.LEDGER_SCHEMA)
    if appended is None:
        return set()
    rows = (appended.where((F.col("job_name") == DAILY_STAGES[-1][0]) & F.col("status").isin("SUCCESS", "WARNING"))
            .select("target_date").distinct().collect())
    return {r["target_date"] for r in rows}
