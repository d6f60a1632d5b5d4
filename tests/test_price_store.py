"""Rewriting dates of the raw bar store replaces exactly those dates (checked against a direct computation)."""

import datetime as dt

from pyspark.sql import functions as F

from eodlake.operators import instruments, normalize, prices
from eodlake.plans import jobs
from eodlake.sources.store import partition_text
from eodlake.sources.tables import Tables
from tests.compare import rows_of
from tests.conftest import data_folder


def test_rewrite_replaces_only_rewritten_pairs(spark):
    folder = data_folder("sf0.01")
    got = jobs.write_price_partitions(spark, folder)
    t = Tables(spark, folder)
    typed = normalize.normalize_price_feed(t.price_feed)
    active = instruments.active_tradable_instruments(t.instrument_master)
    ts = dt.datetime(2026, 1, 1)

    def ingest(start, end):
        bars = prices.ingest_daily_price_raw(typed, active, ts, start, end)
        return bars.withColumn("market_part", partition_text(F.col("market_code")))

    w1 = ingest(dt.date(2025, 3, 3), dt.date(2025, 3, 31))
    w2 = ingest(dt.date(2025, 3, 17), dt.date(2025, 3, 21))
    rewritten = w2.select("market_part", "trade_date").distinct()
    kept = (w1.join(rewritten, ["market_part", "trade_date"], "left_anti")
            .where(~F.col("trade_date").between(dt.date(2025, 3, 17), dt.date(2025, 3, 21))))
    expected = kept.unionByName(w2)
    cols = ["market_part", "trade_date", "instrument_id", "market_code", "open", "high", "low", "close", "volume",
            "turnover", "data_source"]
    assert rows_of([r.asDict() for r in got.select(*cols).collect()], cols, 6) == \
        rows_of([r.asDict() for r in expected.select(*cols).collect()], cols, 6)
    months = {(r["year"], r["month"]) for r in got.select("year", "month").distinct().collect()}
    assert all(len(m) == 2 for _, m in months)


def test_failed_batches_are_marked_without_moving_the_typed_rows(spark):
    typed = spark.createDataFrame([(1, 0, 0), (1, 1, 2), (2, 0, 0), (2, 0, 0), (3, 0, 1)], "response_id long, seq int, error_count int")
    marked = normalize.mark_failed_batches(typed, normalize.failed_batches(typed))
    assert sorted(marked.collect()) == sorted(normalize.with_batch_ok(typed).collect())
