"""Current bars don't depend on how deliveries are loaded, also when the store is opened again in between."""

import datetime as dt

from eodlake.plans import jobs
from eodlake.plans.pipeline import Pipeline
from eodlake.sources.store import Store
from tests.conftest import data_folder

FIRST, SPLIT, LAST = dt.date(2025, 6, 16), dt.date(2025, 6, 25), dt.date(2025, 7, 4)


def test_loads_in_any_order_give_the_same_bars(spark, tmp_path):
    folder, root = data_folder("sf0.001"), str(tmp_path / "store")
    at_once = sorted(map(tuple, jobs.current_daily_bars(spark, folder, FIRST, LAST).collect()))
    open_again = lambda: Store(spark, root, base=Pipeline(spark, folder).store.base)
    jobs.current_daily_bars(spark, folder, start=SPLIT + dt.timedelta(days=1), end=LAST, store=open_again())
    jobs.current_daily_bars(spark, folder, start=FIRST, end=SPLIT, store=open_again())
    again = jobs.current_daily_bars(spark, folder, start=SPLIT, end=SPLIT, store=open_again())
    assert sorted(map(tuple, again.collect())) == at_once


def test_ledger_goes_on_in_a_store_that_is_opened_again(spark, tmp_path):
    runs = spark.createDataFrame([("job", "PRICE", FIRST, "SUCCESS", 1, 1)],
                                 "job_name string, data_domain string, target_date date, status string, "
                                 "row_count long, order_no int")
    for _ in range(3):
        Store(spark, str(tmp_path / "store")).append_runs(runs, dt.datetime(2025, 1, 2, 18))
    ids = [r.ingest_run_id for r in Store(spark, str(tmp_path / "store")).ledger().collect()]
    assert sorted(ids) == [1, 2, 3]
