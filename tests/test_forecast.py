"""Forecast of zone demand: against a plain version, and its error on held-out weeks."""

import datetime as dt
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tripflow.operators.forecast import zone_demand
from tripflow.queries.reports import forecast_zone_demand
from tripflow.queries.tables import fact_after_backfill

FIRST = dt.date(2021, 12, 13)
MIDNIGHT = dt.datetime(2021, 12, 13)
HOUR = dt.timedelta(hours=1)
SCHEMA = "pu_location_id int, tpep_pickup_datetime timestamp_ntz"


def plain_forecast(trips, weeks, prior):
    """Forecasts by zone and hour, one hour at a time."""
    trips = [(zone, at.replace(minute=0)) for zone, at in trips if zone is not None and at is not None and at < MIDNIGHT]
    past = [MIDNIGHT - back * HOUR for back in range(1, weeks * 168 + 1)]
    past = {at for at in past if at.day > 1 or at.hour == 23}
    used = [(zone, at) for zone, at in trips if at in past]
    found = {}
    for zone in {zone for zone, _ in trips}:
        share = sum(other == zone for other, _ in used) / len(used) if used else 0
        for slot in range(168):
            hour = MIDNIGHT + slot * HOUR
            same = {hour - week * 168 * HOUR for week in range(1, weeks + 1)} & past
            usual = share * sum(at in same for _, at in used) / len(same) if same else 0
            found[zone, hour] = (sum(trip in used and trip[1] in same for trip in trips if trip[0] == zone) + prior * usual) / (
                len(same) + prior
            )
    return found


@pytest.mark.parametrize("weeks", [1, 2, 3])
def test_forecast_equals_plain_version(spark, weeks):
    random = Random(weeks)
    trips = [(random.choice([1, 1, 1, 2, 3]), MIDNIGHT - random.randrange(1, 40_000) * HOUR / 60) for _ in range(150)]
    trips += [(4, dt.datetime(2020, 2, 29, 5)), (5, MIDNIGHT), (None, MIDNIGHT - HOUR), (1, None), (1, MIDNIGHT + 200 * HOUR)]
    trips += [(2, MIDNIGHT + HOUR * 1.5)] * 3
    found = zone_demand(spark.createDataFrame(trips, SCHEMA), FIRST, weeks, 2.0).collect()
    expected = plain_forecast(trips, weeks, 2.0)
    assert {(row.zone_id, row.hour_start): pytest.approx(row.forecast) for row in found} == expected
    assert len(found) == len(expected) == 4 * 168
    assert {(row.zone_id, row.hour_start): row.pickups for row in found if row.pickups} == {(2, MIDNIGHT + HOUR): 3}


def test_no_trips_give_no_forecast(spark):
    assert zone_demand(spark.createDataFrame([], SCHEMA), FIRST).isEmpty()


def test_forecast_beats_repeating_last_week_and_ignores_later_trips(spark):
    found = forecast_zone_demand(spark, data_dir("sf0.01")).toPandas()
    fact = fact_after_backfill(spark, data_dir("sf0.01"))
    last_week = zone_demand(fact, FIRST - dt.timedelta(days=7)).withColumn("hour_start", F.expr("hour_start + interval 7 days"))
    naive = last_week.select("zone_id", "hour_start", F.col("pickups").alias("naive")).toPandas()
    both = found.merge(naive, on=["zone_id", "hour_start"], how="left").fillna({"naive": 0})
    assert ((both.forecast - both.pickups) ** 2).sum() <= 0.75 * ((both.naive - both.pickups) ** 2).sum()
    assert both.forecast.sum() == pytest.approx(both.pickups.sum(), rel=1 / 3)

    before = zone_demand(fact.where(F.col("tpep_pickup_datetime") < F.lit("2021-12-13").cast("timestamp_ntz")), FIRST).toPandas()
    order = ["zone_id", "hour_start"]
    assert before.sort_values(order).forecast.tolist() == pytest.approx(found.sort_values(order).forecast.tolist())
    assert not before.pickups.any()
