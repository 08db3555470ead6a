"""Surrogate keys and zone reports over small made-up fact rows."""

import datetime as dt
import math
from collections import Counter, defaultdict
from random import Random

import pytest

from tests.conftest import data_dir
from tripflow.operators import keys
from tripflow.operators.profiles import file_month_drift
from tripflow.operators.zones import hourly_balance, shareable_rides, travel_times
from tripflow.queries import reports, summaries
from tripflow.schema import FACT_COLUMNS, STORED_FACT_SCHEMA

NINE = dt.datetime(2021, 3, 1, 9)


def fact_rows(spark, rows):
    """Fact rows with the given columns; the others are NULL."""
    return spark.createDataFrame([tuple(row.get(name) for name in STORED_FACT_SCHEMA.names) for row in rows], STORED_FACT_SCHEMA)


def test_keys_tell_rows_apart(spark):
    rows = [
        {"store_and_fwd_flag": "N"},
        {"store_and_fwd_flag": "n"},
        {"store_and_fwd_flag": ""},
        {},
        {"trip_period": "1:a", "store_and_fwd_flag": "b"},
        {"trip_period": "1", "store_and_fwd_flag": ":ab"},
        {"vendor_id": 12, "passenger_count": 3},
        {"vendor_id": 1, "passenger_count": 23},
        {"tip_amount": 0.0},
    ]
    found = keys.key_rows(fact_rows(spark, [*rows, {"tip_amount": -0.0}])).collect()
    assert len({row.row_hash for row in found}) == len(rows)
    assert all(len(row.row_hash) == 32 for row in found)
    assert sorted(row.copy_no for row in found if row.tip_amount is not None) == [1, 2]


def test_a_very_common_row_is_numbered_without_gaps(spark, monkeypatch):
    monkeypatch.setattr(keys, "COPIES_PER_PART", 7)
    day = dt.date(2021, 3, 1)
    rows = [{"vendor_id": 1, "load_date": day}] * 50 + [{"vendor_id": 1, "load_date": None}] * 3 + [{"vendor_id": 2}]
    found = keys.key_rows(fact_rows(spark, rows)).collect()
    assert sorted(row.copy_no for row in found if row.vendor_id == 1) == list(range(1, 54))
    assert [row.copy_no for row in found if row.vendor_id == 2] == [1]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_keyed_rows_are_the_fact_rows(spark, tables):
    found = reports.key_fact_rows(spark, data_dir(tables)).toPandas()
    fact = summaries.fact_after_backfill(spark, data_dir(tables)).toPandas()
    assert not found.duplicated(["row_hash", "copy_no"]).any()
    assert Counter(found[fact.columns].astype(str).itertuples(index=False, name=None)) == Counter(
        fact.astype(str).replace("-0.0", "0.0").itertuples(index=False, name=None)
    )
    assert len(found.drop_duplicates(FACT_COLUMNS)) == found["row_hash"].nunique()


def trips_of_a_busy_pair():
    seconds = [(i * i) % 997 - 20 for i in range(600)]
    busy = [(132, 1, s) for s in seconds]
    return [*busy, (None, 1, 60), (None, 1, 90), (1, 1, 0), (1, 132, None), (2, 2, 61)]


def test_travel_times_equal_sorted_groups(spark):
    groups, rows = defaultdict(list), []
    for start, end, seconds in trips_of_a_busy_pair():
        dropoff = None if seconds is None else NINE + dt.timedelta(seconds=seconds)
        rows.append({"pu_location_id": start, "do_location_id": end, "tpep_pickup_datetime": NINE, "tpep_dropoff_datetime": dropoff})
        if seconds and seconds > 0:
            groups[start, end].append(seconds / 60)
    expected = set()
    for (start, end), minutes in groups.items():
        minutes.sort()
        median, slow = (minutes[math.ceil(len(minutes) * share / 10) - 1] for share in (5, 9))
        expected.add((start, end, 9, len(minutes), median, slow))
    assert set(map(tuple, travel_times(fact_rows(spark, rows)).collect())) == expected


def test_balance_counts_each_side_once(spark):
    late = dt.datetime(2021, 3, 1, 8, 59, 59)
    rows = [
        {"pu_location_id": 1, "do_location_id": 2, "tpep_pickup_datetime": NINE, "tpep_dropoff_datetime": late},
        {"pu_location_id": 2, "do_location_id": None, "tpep_pickup_datetime": NINE, "tpep_dropoff_datetime": NINE},
        {"pu_location_id": 2, "do_location_id": 1, "tpep_pickup_datetime": None, "tpep_dropoff_datetime": NINE},
    ]
    eight = dt.datetime(2021, 3, 1, 8)
    found = {tuple(row) for row in hourly_balance(fact_rows(spark, rows)).collect()}
    assert found == {(1, NINE, 1, 1, 0), (2, eight, 0, 1, 1), (2, NINE, 1, 0, 0)}


def most_pairs(times):
    """Largest number of pairs at most five minutes apart, by trying every choice for the first trip."""
    if len(times) < 2:
        return 0
    first, *others = times
    near = [i for i, time in enumerate(others) if abs(time - first) <= 300]
    return max([most_pairs(others), *(1 + most_pairs(others[:i] + others[i + 1 :]) for i in near)])


def test_shared_rides_are_the_most_that_can_pair(spark):
    random = Random(5)
    groups = {(start, 7): [random.randrange(0, 3000, 100) for _ in range(start)] for start in range(1, 9)}
    groups[7, 8] = [0, 300, 601, 601, 86_000, 86_300]
    rows = [
        {"pu_location_id": start, "do_location_id": end, "tpep_pickup_datetime": NINE + dt.timedelta(seconds=time)}
        for (start, end), times in groups.items()
        for time in times
    ]
    left_out = [{"pu_location_id": 264, "do_location_id": 1}, {"pu_location_id": 1}]
    untimed = [{"pu_location_id": 9, "do_location_id": 9}] * 3
    found = {tuple(row) for row in shareable_rides(fact_rows(spark, [*rows, *left_out, *untimed])).collect()}
    assert found == {(*pair, len(times), most_pairs(times)) for pair, times in groups.items()} | {(9, 9, 3, 0)}


def test_a_busy_pair_of_zones_is_split_by_day_and_joined_across_midnight(spark):
    midnight = dt.datetime(2021, 3, 2)
    groups = {(1, 2): [-700, -200, 0, 200, 900], (1, 3): [-86_400, -1, 299, 300], (1, 4): [-1, 300]}
    rows = [
        {"pu_location_id": start, "do_location_id": end, "tpep_pickup_datetime": midnight + dt.timedelta(seconds=time)}
        for (start, end), times in groups.items()
        for time in times
    ]
    found = shareable_rides(fact_rows(spark, rows))
    assert set(map(tuple, found.collect())) == {(*pair, len(times), most_pairs(times)) for pair, times in groups.items()}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    first = [line for line in plan.splitlines() if "Window [" in line][-1]
    assert "day#" in first


def test_drift_of_shifted_equal_and_missing_values(spark):
    january = [{"trip_period": "2021-01", "vendor_id": i, "extra": 0.0, "mta_tax": float(i)} for i in range(4)]
    march = [{"trip_period": "2021-03", "vendor_id": i + 4, "extra": -0.0, "mta_tax": float(i)} for i in range(4)] * 2
    march += [{"trip_period": "2021-03", "tip_amount": 1.0}] * 8
    found = {row.column_name: row for row in file_month_drift(fact_rows(spark, january + march)).collect()}
    assert len(found) == 16
    assert {(row.trip_period, row.previous_period) for row in found.values()} == {("2021-03", "2021-01")}
    assert [found[name].distance for name in ("vendor_id", "extra", "mta_tax", "tip_amount")] == [1.0, 0.0, 0.0, None]
    assert (found["vendor_id"].null_share, found["vendor_id"].previous_null_share) == (0.5, 0.0)
