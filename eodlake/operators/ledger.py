"""Run-ledger analytics and research readiness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eodlake.functions.dates import date_col
from eodlake.functions.parse import strip_ws

SYNC_JOB = "sync_corporate_action_events"
FACTOR_JOB = "build_price_adjustment_factor"
SYNC_CHECK = "corporate_action_sync"

# The ten daily stages in execution order, with their data domains.
DAILY_STAGES = [
    ("sync_market_calendar", "CALENDAR"),
    ("sync_instrument_master", "INSTRUMENT"),
    ("ingest_daily_price_raw", "DAILY_PRICE"),
    ("ingest_index_daily", "INDEX"),
    ("validate_daily_market_data", "DAILY_PRICE"),
    ("build_price_adjustment_factor", "ADJUSTED"),
    ("build_daily_price_adjusted", "ADJUSTED"),
    ("build_universe_snapshot", "UNIVERSE"),
    ("build_feature_snapshot", "FEATURE"),
    ("update_research_ready_status", "READINESS"),
]


def stage_order() -> F.Column:
    """Stage number 1..10 of a ``job_name`` column; NULL for other jobs."""
    expr = None
    for no, (job, _) in enumerate(DAILY_STAGES, start=1):
        expr = (F.when(F.col("job_name") == job, F.lit(no)) if expr is None
                else expr.when(F.col("job_name") == job, F.lit(no)))
    return expr


def latest_runs_by_job_date(ledger: DataFrame) -> DataFrame:
    """The run with the highest id per (job_name, target_date); runs without a date are ignored."""
    last = F.max_by(F.struct("ingest_run_id", "status", "attempt_no", "row_count"), "ingest_run_id")
    return (ledger.where(F.col("target_date").isNotNull())
            .groupBy("job_name", "target_date")
            .agg(last.alias("_l"), F.count(F.lit(1)).alias("runs"))
            .select("job_name", "target_date", "_l.ingest_run_id", "_l.status", "_l.attempt_no", "_l.row_count",
                    "runs"))


def corporate_action_sync_preflight(ledger: DataFrame, dates: DataFrame) -> DataFrame:
    """Per date: the latest sync run's raw status, whether it counts as synced, and the cleaned status."""
    runs = (latest_runs_by_job_date(ledger).where(F.col("job_name") == SYNC_JOB)
            .select("target_date", F.col("status").alias("raw_status")))
    out = dates.select(F.col("trade_date")).join(
        runs.withColumnRenamed("target_date", "trade_date"), "trade_date", "left")
    cleaned = F.nullif(F.upper(strip_ws(F.col("raw_status"))), F.lit(""))
    return out.select("trade_date", F.lit(SYNC_CHECK).alias("check_name"), "raw_status",
                      F.coalesce(F.col("raw_status").isin("SUCCESS", "WARNING"), F.lit(False)).alias("synced"),
                      F.coalesce(cleaned, F.lit("MISSING")).alias("preflight_status"))


def preflight_summary(ledger: DataFrame) -> DataFrame:
    """Counts of factor-build preflight statuses per date and overall (``is_total``)."""
    builds = (latest_runs_by_job_date(ledger).where(F.col("job_name") == FACTOR_JOB)
              .select(F.col("target_date").alias("trade_date")))
    outcomes = corporate_action_sync_preflight(ledger, builds)
    s = F.col("preflight_status")
    return (outcomes.rollup("trade_date")
            .agg(F.count(F.lit(1)).alias("checks"),
                 F.count_if(s == "SUCCESS").alias("success"),
                 F.count_if(s == "WARNING").alias("warning"),
                 F.count_if(s == "MISSING").alias("missing"),
                 F.count_if(s == "NOT_REQUIRED").alias("not_required"),
                 F.grouping("trade_date").alias("_g"))
            .select(F.col("trade_date").alias("target_date"), (F.col("_g") == 1).alias("is_total"), "checks",
                    "success", "warning", "missing", "not_required"))


def rollup_outcomes(outcomes: DataFrame) -> DataFrame:
    """One row: outcomes up to and including the first FAILED (by date, then stage) rolled up.

    ``outcomes`` has target_date, stage_no, job_name, status and row_count.
    """
    cut = outcomes.where(F.col("status") == "FAILED").agg(
        F.min(F.struct("target_date", "stage_no", "job_name")).alias("_cut"))
    kept = outcomes.crossJoin(cut).where(
        F.col("_cut").isNull()
        | (F.struct("target_date", "stage_no", "job_name") <= F.col("_cut")))
    summary = kept.agg(
        F.count(F.lit(1)).alias("outcomes"),
        F.coalesce(F.sum(F.coalesce("row_count", F.lit(0))), F.lit(0)).cast("long").alias("total_rows"),
        F.max((F.col("status") == "FAILED").cast("int")).alias("_f"),
        F.max((F.col("status") == "WARNING").cast("int")).alias("_w"))
    status = (F.when(F.col("_f") == 1, F.lit("FAILED")).when(F.col("_w") == 1, F.lit("WARNING"))
              .when(F.col("outcomes") == 0, F.lit("WARNING")).otherwise(F.lit("SUCCESS")))
    return summary.crossJoin(cut).select(
        "outcomes", "total_rows", status.alias("status"), F.col("_cut.target_date").alias("failed_date"),
        F.col("_cut.job_name").alias("failed_stage"))


def run_rollup(ledger: DataFrame, start=None, end=None) -> DataFrame:
    """Roll the latest daily-stage runs of a date range up to one status and row total."""
    runs = latest_runs_by_job_date(ledger).withColumn("stage_no", stage_order()).where(
        F.col("stage_no").isNotNull())
    if start is not None:
        runs = runs.where(F.col("target_date") >= date_col(start))
    if end is not None:
        runs = runs.where(F.col("target_date") <= date_col(end))
    return rollup_outcomes(runs)


def discover_catchup_dates(open_dates: DataFrame, ready_status: DataFrame, ledger: DataFrame,
                           include_research_ready: bool = False, include_unsynced: bool = False) -> DataFrame:
    """Open dates that still need an end-of-day build, with the reason.

    ``open_dates`` are the candidate sessions (trade_date). The ledger is read
    only when unsynced dates are asked for.
    """
    if include_research_ready:
        return open_dates.select("trade_date", F.lit("all").alias("reason"))
    status = ready_status.select("trade_date", F.col("research_ready").alias("_ready"))
    base = open_dates.select("trade_date").join(status, "trade_date", "left")
    reason = (F.when(F.col("_ready").isNull(), F.lit("no_status"))
              .when(~F.col("_ready"), F.lit("not_ready")))
    if include_unsynced:
        runs = (latest_runs_by_job_date(ledger).where(F.col("job_name") == SYNC_JOB)
                .select(F.col("target_date").alias("trade_date"),
                        F.upper(F.col("status")).isin("SUCCESS", "WARNING").alias("_synced")))
        base = base.join(runs, "trade_date", "left")
        reason = reason.when(~F.coalesce(F.col("_synced"), F.lit(False)), F.lit("unsynced"))
    return base.select("trade_date", reason.alias("reason")).where(F.col("reason").isNotNull())


READINESS_NOTES = ["reference_not_ready", "raw_not_ready", "validation_not_passed", "adjusted_not_ready",
                   "feature_not_ready"]


def research_ready_status(dates: DataFrame, market_days: DataFrame, instruments: DataFrame, bars: DataFrame,
                          validation: DataFrame, adjusted: DataFrame, features: DataFrame,
                          preflight: DataFrame | None) -> DataFrame:
    """The six readiness gates of each date, their AND and the notes of the failed ones.

    Each input contributes one distinct-date (or per-date aggregate) frame, so
    the gates are left joins of small per-date sets onto the requested dates.
    ``preflight`` is :func:`corporate_action_sync_preflight` output, or None when
    the sync gate is off.
    """
    d = dates.select("trade_date")
    have_instruments = instruments.agg((F.count(F.lit(1)) > 0).alias("_inst"))

    def flag(df: DataFrame, date_col_name: str, name: str) -> DataFrame:
        return df.select(F.col(date_col_name).alias("trade_date")).distinct().withColumn(name, F.lit(True))

    checks = (validation.groupBy("trade_date")
              .agg((F.max((F.col("result") == "FAIL").cast("int")) == 0).alias("_validated")))
    out = (d.join(flag(market_days, "trade_date", "_cal"), "trade_date", "left")
           .crossJoin(have_instruments)
           .join(flag(bars, "trade_date", "_raw"), "trade_date", "left")
           .join(checks, "trade_date", "left")
           .join(flag(adjusted, "trade_date", "_adj"), "trade_date", "left")
           .join(flag(features, "snapshot_date", "_feat"), "trade_date", "left"))
    if preflight is not None:
        out = out.join(preflight.select("trade_date", "raw_status", F.col("synced").alias("_sync")),
                       "trade_date", "left")
        sync = F.coalesce(F.col("_sync"), F.lit(False))
        sync_note = F.concat(F.lit("corporate_action_sync_not_ready("),
                             F.coalesce(F.col("raw_status"), F.lit("None")), F.lit(")"))
    else:
        sync = F.lit(True)
        sync_note = F.lit(None).cast("string")
    gates = {
        "reference_ready": F.coalesce(F.col("_cal"), F.lit(False)) & F.col("_inst"),
        "raw_ready": F.coalesce(F.col("_raw"), F.lit(False)),
        "validated": F.coalesce(F.col("_validated"), F.lit(False)),
        "adjusted_ready": F.coalesce(F.col("_adj"), F.lit(False)),
        "feature_ready": F.coalesce(F.col("_feat"), F.lit(False)),
    }
    notes = [F.when(~g, F.lit(note)) for g, note in zip(gates.values(), READINESS_NOTES)]
    notes.append(F.when(~sync, sync_note))
    ready = gates["reference_ready"] & gates["raw_ready"] & gates["validated"] & gates["adjusted_ready"] \
        & gates["feature_ready"] & sync
    joined = F.concat_ws(",", *notes)
    return out.select("trade_date", *[g.alias(n) for n, g in gates.items()], ready.alias("research_ready"),
                      F.when(ready, F.lit("ready")).otherwise(joined).alias("status_note"))
