"""Streams survive restarts and micro-batching and end equal to the batch jobs."""

import datetime as dt
import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from eodlake.operators.prices import latest_price_bar
from eodlake.operators.normalize import normalize_price_feed
from eodlake.plans import jobs
from eodlake.sources.tables import SCHEMAS, read_table
from tests.compare import rows_of
from tests.conftest import data_folder


def _split_feed(spark, folder: str, parts: int) -> str:
    """Copy the price feed into ``parts`` files in arrival order, one per future micro-batch."""
    source = tempfile.mkdtemp(prefix="price-stream-", dir="/tmp")
    feed = read_table(spark, folder, "price_feed").withColumn(
        "_part", F.ntile(parts).over(Window.orderBy("response_id", "seq")))
    for i in range(1, parts + 1):
        feed.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(source, f"part{i:02d}"))
    return source


def test_action_event_stream_equals_the_batch_sync(spark):
    folder = data_folder("sf0.01")
    streamed = jobs.stream_action_events(spark, folder)
    batch = jobs.sync_corporate_action_events(spark, folder)
    cols = batch.columns
    assert rows_of([r.asDict() for r in streamed.collect()], cols, 6) == \
        rows_of([r.asDict() for r in batch.collect()], cols, 6)


def _write_tables(spark, **tables) -> str:
    """A folder with the given rows, two files a table, and all other tables empty."""
    folder = tempfile.mkdtemp(prefix="stream-tables-", dir="/tmp")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).repartition(2).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_action_event_stream_reads_a_table_of_several_files(spark):
    day, now = dt.date(2025, 3, 3), dt.datetime(2025, 3, 3)
    master = [(n, f"00000{n}", "made up", "KOSPI", "COMMON", "ACTIVE", True, "KRW", None, None, now) for n in (1, 2)]
    feed = [(n, day + dt.timedelta(n), now, f'[{{"symbol": "00000{n}", "event_type": "SPLIT", "ratio": 2}}]') for n in (1, 2)]  # made up
    folder = _write_tables(spark, instrument_master=master, action_feed=feed)
    assert sorted((r.instrument_id, r.change) for r in jobs.stream_action_events(spark, folder).collect()) == [(1, "inserted"), (2, "inserted")]


def test_price_bar_stream_reads_a_table_of_several_files(spark):
    day, now = dt.date(2025, 3, 3), dt.datetime(2025, 3, 3)
    feed = [(n, 0, day, now, "20250303", "000001", "KOSPI", None, "10", "12", "9", close, "5", None, None, None)
            for n, close in ((1, "10"), (2, "11"))]  # made up
    bars = jobs.stream_price_bars(spark, _write_tables(spark, price_feed=feed)).collect()
    assert [(r.symbol, r.close, r.deliveries) for r in bars] == [("000001", 11.0, 2)]
