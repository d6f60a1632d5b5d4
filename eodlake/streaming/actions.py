"""Corporate-action disclosures merged into the stored events as responses stream in.

Responses arrive ordered by (requested_date, response_id). A requested day can
fail as a whole (any unusable response or bad record), so a day is merged only
once it is complete, which is when the stream has moved past it; the last day is
merged when the stream ends. Each micro-batch first stages its responses in a
partition keyed by batch id (a replay overwrites the same partition), then
merges every completed day not merged yet. The events table records the last
merged day, so a restarted stream neither loses nor repeats a merge. Change
tags accumulate against the initial store: a row keeps the first change it got.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eodlake.functions.dates import date_frame
from eodlake.operators import actions as A
from eodlake.operators.merge import CHANGE_UNTOUCHED
from eodlake.sources.store import Store
from eodlake.sources.tables import SCHEMAS

STAGED = "stream_action_responses"
EVENTS = "stream_action_events"


def action_feed_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                       files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["action_feed"]).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _initial_events(stored_events: DataFrame) -> DataFrame:
    return stored_events.select(*A.EVENT_COLUMNS, "created_at", F.lit(CHANGE_UNTOUCHED).alias("change"),
                                F.lit(None).cast("date").alias("merged_through"))


def merge_completed_days(store: Store, stored_events: DataFrame, preferred: DataFrame, run_ts,
                         final: bool = False) -> None:
    """Merge the staged days that are complete and not merged yet."""
    staged = store.read_partitions(STAGED, "response_id long, requested_date date, received_at timestamp, "
                                           "body string, batch_id long")
    if staged is None:
        return
    current = store.read(EVENTS)
    if current is None:
        current = _initial_events(stored_events)
    bounds = staged.agg(F.max("requested_date").alias("hi")).first()
    merged_through = current.agg(F.max("merged_through")).first()[0]
    if bounds["hi"] is None:
        return
    upper = bounds["hi"] if final else bounds["hi"] - dt.timedelta(days=1)
    lower = merged_through + dt.timedelta(days=1) if merged_through else None
    responses = staged.where(F.col("requested_date") <= F.lit(upper))
    if lower is not None:
        responses = responses.where(F.col("requested_date") >= F.lit(lower))
    first_day = lower or responses.agg(F.min("requested_date")).first()[0]
    if first_day is None or first_day > upper:
        return
    responses = responses.dropDuplicates(["response_id"])
    records = A.disclosure_records(responses)
    mapped = A.mapped_disclosures(records, preferred, date_frame(store.spark, first_day, upper))
    prior = current.drop("merged_through").withColumnRenamed("change", "_prior")
    merged = A.sync_corporate_action_events(prior, mapped, run_ts)
    keep_first = F.when(F.col("_prior").isNull() | (F.col("_prior") == CHANGE_UNTOUCHED), F.col("change")) \
        .otherwise(F.col("_prior"))
    out = merged.withColumn("change", keep_first).drop("_prior").withColumn("merged_through", F.lit(upper))
    store.replace(EVENTS, out)


def start_action_event_stream(stream: DataFrame, store: Store, stored_events: DataFrame, preferred: DataFrame,
                              checkpoint: str, run_ts, available_now: bool = True) -> StreamingQuery:
    def apply(batch: DataFrame, batch_id: int) -> None:
        store.write_partitions(STAGED, batch.withColumn("batch_id", F.lit(batch_id).cast("long")), ["batch_id"])
        merge_completed_days(store, stored_events, preferred, run_ts)

    query = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    if available_now:
        query = query.trigger(availableNow=True)
    return query.start()


def maintained_events(store: Store) -> DataFrame | None:
    current = store.read(EVENTS)
    return None if current is None else current.drop("merged_through")
