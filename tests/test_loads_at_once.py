"""Loads that run at the same time, late trips, monthly files and many refreshes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.edge_rows import edge_source
from tests.test_stopped_loads import FIRST, LAST, contents, tables
from tripflow.errors import MissingMonthError
from tripflow.operators.conform import conform_trips
from tripflow.plans import load
from tripflow.session import few_rows, new_work_dir
from tripflow.sinks import FactTable

DAY = dt.date(2021, 1, 2)


def test_monthly_files_load_like_tables(spark):
    source = edge_source(spark)
    base = new_work_dir(spark, "months")
    for month in ("2021-01", "2021-02"):
        rows = source.where(F.col("file_month") == month).drop("file_month", "delivered_at")
        rows.write.parquet(f"{base}/data/{month}/yellow_tripdata_{month}.parquet")
    expected = tables(spark)
    load.backfill(expected[0], conform_trips(source), FIRST, LAST, summaries=expected[1])
    fact, store = tables(spark)
    load.run_day_from_month_file(fact, base, "2021-01-31", summaries=store)
    with pytest.raises(MissingMonthError, match="2021-03"):
        load.backfill_month_files(fact, base, FIRST, "2021-03-01", summaries=store)
    assert {row[0] for row in fact.read().select("load_date").collect()} == {dt.date(2021, 1, 31)}
    for _ in range(2):
        load.backfill_month_files(fact, base, FIRST, LAST, summaries=store)
        assert contents(fact, store) == contents(*expected)


def test_summaries_open_few_files_after_many_refreshes(spark, monkeypatch):
    monkeypatch.setattr("tripflow.sinks.summary.MOST_MERGES", 3)
    rows = conform_trips(edge_source(spark))
    fact, store = tables(spark)
    load.backfill(fact, rows, FIRST, LAST, summaries=store)
    before = contents(fact, store)
    touched = store.daily().select("date").distinct()
    for _ in range(8):
        store.merge("daily", store.daily(), touched)
    assert contents(fact, store) == before
    assert len(store.read().inputFiles()) <= 5


def test_an_absent_table_reads_as_empty(spark):
    assert FactTable(spark, new_work_dir(spark, "absent")).read().count() == 0


def test_few_records_need_one_task(spark):
    rows = few_rows(spark, [(1, None), (2, DAY)], "id long, day date")
    assert rows.rdd.getNumPartitions() == 1
    assert [tuple(row) for row in rows.collect()] == [(1, None), (2, DAY)]
    assert few_rows(spark, [], "id long").count() == 0
