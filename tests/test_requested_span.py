"""Without given dates, jobs read all that the feeds hold, whenever it was requested."""

from pyspark.sql import functions as F

from eodlake.plans.pipeline import Pipeline
from tests.conftest import data_folder


def test_later_requests_count(spark):
    folder = data_folder("sf0.001")
    given = Pipeline(spark, folder, publish=set())
    later = Pipeline(spark, folder, publish=set(), feeds={
        name: given.feed(name).withColumn("requested_date", F.date_add("requested_date", 730))
        for name in ("action_feed", "price_feed", "index_feed")})
    for read in (lambda p: p.mapped_disclosures(), lambda p: p.ingest_index_daily(), lambda p: p.ingest_daily_price_raw()):
        assert read(later).count() == read(given).count() > 0
    days = [(r.requested_date, r.records) for r in given.action_sync_summary().collect()]
    shifted = [(r.requested_date, r.records) for r in later.action_sync_summary().collect()]
    assert sorted(n for _, n in days) == sorted(n for _, n in shifted)
    assert (max(shifted)[0] - max(days)[0]).days == 730


def test_empty_feeds_have_no_days(spark):
    given = Pipeline(spark, data_folder("sf0.001"), publish=set())
    empty = Pipeline(spark, data_folder("sf0.001"), publish=set(), feeds={
        name: given.feed(name).limit(0) for name in ("action_feed", "price_feed", "index_feed")})
    assert empty.weekdays().count() == 0
    assert empty.corporate_action_catchup().count() == 0
