"""Loads that stop midway, deliveries of several files, monthly files of different types."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.edge_rows import edge_source
from tripflow.errors import MissingMonthError
from tripflow.operators.conform import conform_trips
from tripflow.plans import load
from tripflow.plans.guard import window_row_counts
from tripflow.queries import loading, summaries
from tripflow.session import new_work_dir
from tripflow.sinks import FactTable, SummaryStore
from tripflow.streaming import announce, load_new_deliveries

FIRST, LAST = dt.date(2021, 1, 1), dt.date(2021, 2, 1)


def tables(spark):
    root = new_work_dir(spark, "stopped")
    return FactTable(spark, f"{root}/fact").ensure(), SummaryStore(spark, f"{root}/summaries").ensure()


def contents(fact, store):
    return [sorted(map(str, frame.collect())) for frame in (fact.read(), store.daily(), store.monthly())]


def test_repair_empties_a_window_without_source_rows(spark):
    source = edge_source(spark)
    fact, store = tables(spark)
    load.load_window(spark, fact, conform_trips(source), "2021-01-02", summaries=store)
    assert fact.read().count() > 0
    load.repair_window(fact, conform_trips(source.limit(0)), "2021-01-02", summaries=store)
    assert fact.read().count() == store.read().count() == 0
    with pytest.raises(MissingMonthError):
        load.repair_window(fact, conform_trips(source), "2022-01-02", required=source)


def test_a_delivery_is_loaded_whole_whatever_its_files(spark):
    source = edge_source(spark)
    expected, store = tables(spark)
    load.backfill(expected, conform_trips(source), FIRST, LAST, summaries=store)
    fact, streamed = tables(spark)
    root = new_work_dir(spark, "deliveries")
    # Raw monthly files hold neither their month nor their time of delivery.
    months = sorted(row[0] for row in source.select("file_month").distinct().collect())
    for number, month in enumerate(months):
        rows = source.where(F.col("file_month") == month).drop("file_month", "delivered_at")
        rows.repartition(3).write.parquet(f"{root}/{month}")
        announce(spark, f"{root}/arrivals", [(f"{root}/{month}", "monthly", month, dt.datetime(2021, 3, 1 + number))])
    folder = f"{root}/arrivals".removeprefix("file:")
    for name in os.listdir(folder):
        os.utime(f"{folder}/{name}", (0, 0))
    for _ in range(2):
        load_new_deliveries(spark, f"{root}/arrivals", fact, f"{root}/checkpoint", FIRST, LAST, summaries=streamed)
        assert contents(fact, streamed) == contents(expected, store)


def test_monthly_files_of_different_types_load_together(spark):
    source = edge_source(spark)
    base = new_work_dir(spark, "months")
    for month, kind in (("2021-01", "double"), ("2021-02", "bigint")):
        rows = source.where(F.col("file_month") == month).drop("file_month", "delivered_at")
        rows = rows.withColumn("passenger_count", F.col("passenger_count").cast(kind))
        rows.write.parquet(f"{base}/data/{month}/yellow_tripdata_{month}.parquet")
    files = load.conform_month_files(spark, base, ["2021-01", "2021-02"])
    assert files.count() == source.where("file_month in ('2021-01', '2021-02')").count()
    with pytest.raises(MissingMonthError, match="2021-03"):
        load.conform_month_files(spark, base, ["2021-02", "2021-03"])


def test_the_guard_opens_only_the_partitions_of_its_range(spark):
    fact, _ = tables(spark)
    load.load_window(spark, fact, conform_trips(edge_source(spark)), "2021-01-02")
    plan = window_row_counts(fact.read_run_dates(FIRST, FIRST), FIRST, FIRST)._jdf.queryExecution().executedPlan().toString()
    assert "load_date" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_summaries_join_metrics_and_winners(spark):
    """Each period has its metrics once per most used payment type."""
    folder = data_dir("sf0.001")
    metrics = {row.date: row for row in summaries.period_metrics_daily(spark, folder).collect()}
    winners = {tuple(row) for row in summaries.top_payment_type_daily(spark, folder).collect()}
    rows = summaries.daily_trips_after_backfill(spark, folder).collect()
    assert {(row.date, row.most_payment_type) for row in rows} == winners and len(rows) == len(winners)
    for row in rows:
        for name, value in metrics[row.date].asDict().items():
            assert row[name] == (pytest.approx(value) if isinstance(value, float) else value), name


def test_loading_jobs_on_tables_with_repeated_and_missing_values(spark):
    folder = data_dir("odd")
    once = loading.backfill_year(spark, folder)
    again = loading.backfill_resume(spark, folder)
    assert once.exceptAll(again).count() == again.exceptAll(once).count() == 0
