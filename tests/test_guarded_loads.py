"""State scenarios of the guarded loads, on the hand-made edge rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.edge_rows import EDGE, edge_source
from tripflow.errors import MissingColumnsError, MissingMonthError
from tripflow.operators.conform import conform_trips
from tripflow.plans.load import backfill, load_window
from tripflow.session import new_work_dir
from tripflow.sinks import FactTable, SummaryStore

FIRST, LAST = dt.date(2021, 1, 1), dt.date(2021, 2, 1)


def _tables(spark, label):
    root = new_work_dir(spark, label)
    return FactTable(spark, f"{root}/fact").ensure(), SummaryStore(spark, f"{root}/summaries").ensure()


def _sorted(df):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.collect())


def test_loading_twice_changes_nothing(spark):
    source = edge_source(spark)
    fact, store = _tables(spark, "twice")
    backfill(fact, conform_trips(source), FIRST, LAST, summaries=store, required=source)
    first_fact, first_daily = _sorted(fact.read()), _sorted(store.daily())
    report = backfill(fact, conform_trips(source), FIRST, LAST, summaries=store, required=source)
    windows_with_rows = {r[0] for r in fact.read().select("load_date").distinct().collect()}
    assert set(report.skipped) == windows_with_rows
    assert not windows_with_rows & set(report.loaded)
    assert _sorted(fact.read()) == first_fact
    assert _sorted(store.daily()) == first_daily
    assert len(first_fact) == 8


def test_late_row_for_a_loaded_window_is_ignored(spark):
    fact, _ = _tables(spark, "late")
    load_window(spark, fact, conform_trips(edge_source(spark)), "2021-01-02")
    before = _sorted(fact.read())
    late = list(EDGE) + [("2021-01", "2021-01-03 01:00:00", "2021-01-03 01:10:00", 1, 1, 7, 0, 2.5, 0)]
    report = load_window(spark, fact, conform_trips(edge_source(spark, late)), "2021-01-02")
    assert report.skipped == [dt.date(2021, 1, 2)]
    assert _sorted(fact.read()) == before


def test_an_empty_window_stays_unloaded(spark):
    fact, _ = _tables(spark, "empty")
    report = load_window(spark, fact, conform_trips(edge_source(spark)), "2021-01-10")
    assert report.loaded == [dt.date(2021, 1, 10)] and fact.read().count() == 0
    later = list(EDGE) + [("2021-01", "2021-01-11 02:00:00", "2021-01-11 02:10:00", 1, 1, 7, 0, 2.5, 0)]
    load_window(spark, fact, conform_trips(edge_source(spark, later)), "2021-01-10")
    assert fact.read().count() == 1


def test_a_missing_month_fails_and_changes_nothing(spark):
    source = edge_source(spark)
    fact, store = _tables(spark, "missing_month")
    with pytest.raises(MissingMonthError, match="2021-03"):
        load_window(spark, fact, conform_trips(source), "2021-03-01", summaries=store, required=source)
    assert fact.read().count() == 0 and store.read().count() == 0


def test_a_missing_column_fails_before_any_write(spark):
    with pytest.raises(MissingColumnsError, match="airport_fee"):
        conform_trips(edge_source(spark).drop("airport_fee"))


def test_an_extra_column_and_other_spelling_give_the_same_rows(spark):
    source = edge_source(spark)
    renamed = source.withColumnRenamed("store_and_fwd_flag", "Store_and_fwd_flag").withColumn(
        "cbd_congestion_fee", F.lit(0.75)
    )
    assert _sorted(conform_trips(renamed)) == _sorted(conform_trips(source))


def test_day_by_day_in_any_order_equals_one_backfill(spark):
    source = edge_source(spark)
    days = [FIRST + dt.timedelta(days=i) for i in (0, 1, 9, 30, 31)]
    random.Random(7).shuffle(days)
    daily_fact, _ = _tables(spark, "day_by_day")
    for d in days:
        load_window(spark, daily_fact, conform_trips(source), d)
    bulk_fact, _ = _tables(spark, "bulk")
    backfill(bulk_fact, conform_trips(source), FIRST, LAST)
    assert _sorted(daily_fact.read()) == _sorted(bulk_fact.read())


def test_a_stopped_backfill_resumes_without_duplicates(spark):
    source = edge_source(spark)
    fact, _ = _tables(spark, "resume")
    backfill(fact, conform_trips(source), FIRST, LAST, after_commit=lambda _a, _b: False)
    assert fact.read().where(F.col("load_date") >= F.lit("2021-02-01").cast("date")).count() == 0
    backfill(fact, conform_trips(source), FIRST, LAST)
    full, _ = _tables(spark, "resume_full")
    backfill(full, conform_trips(source), FIRST, LAST)
    assert _sorted(fact.read()) == _sorted(full.read())
