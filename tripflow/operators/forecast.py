"""Forecast of the trips that start in each zone and hour of the coming week."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.columns import calendar_date
from tripflow.schema import PICKUP

WEEK_HOURS = 7 * 24


def is_loaded(day: Column, hour: Column) -> Column:
    """False for the first 23 hours of a month: no daily run takes them from the month's file."""
    return (F.day(day) > 1) | (hour >= 23)


def zone_demand(fact: DataFrame, first_day: dt.date, weeks: int = 8, prior_weeks: float = 4.0) -> DataFrame:
    """Expected and actual pickups per zone and hour in the seven days from ``first_day``.

    The forecast is the zone's mean in the same hour of the last ``weeks`` weeks.  As single
    zones have few trips in an hour, it is drawn towards the zone's share of all trips in that
    hour, which counts like ``prior_weeks`` further weeks.  Hours that no run loads are left
    out of all means.  Trips from ``first_day`` on only count as actual pickups.

    Every zone with an earlier trip has all 168 hours.  Trips without zone or pickup time are
    left out.  Trips are counted in one pass, and only counts per zone and hour of the week
    are shuffled.
    """
    day, hour = calendar_date(PICKUP), F.hour(PICKUP)
    at = F.datediff(day, F.lit(first_day)) * 24 + hour
    recent = at.between(-weeks * WEEK_HOURS, -1) & is_loaded(day, hour)
    counts = (
        fact.where(F.col("pu_location_id").isNotNull() & (at < WEEK_HOURS))
        .groupBy(F.col("pu_location_id").alias("zone_id"), F.pmod(at, F.lit(WEEK_HOURS)).alias("slot"))
        .agg(F.count_if(recent).alias("recent"), F.count_if(at >= 0).alias("pickups"), F.count_if(at < 0).alias("earlier"))
    )
    zones = counts.groupBy("zone_id").agg(
        F.sum("earlier").alias("earlier"),
        F.map_from_entries(F.collect_list(F.struct("slot", F.struct("recent", "pickups")))).alias("found"),
    )
    slots = zones.where("earlier > 0").select("zone_id", "found", F.explode(F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1))).alias("slot"))

    def count(name: str) -> Column:
        return F.coalesce(F.try_element_at("found", "slot")[name], F.lit(0)).alias(name)

    def loaded_before(week: Column) -> Column:
        return is_loaded(F.date_add(F.lit(first_day), F.expr("cast(slot div 24 as int)") - week * 7), F.col("slot") % 24)

    loaded = F.size(F.filter(F.sequence(F.lit(1), F.lit(weeks)), loaded_before))
    grid = slots.select("zone_id", "slot", count("recent"), count("pickups"), loaded.alias("loaded"))

    # Every zone has every slot, so a zone's own rows also add up to the totals of all zones.
    of_slot, of_zone = Window.partitionBy("slot"), Window.partitionBy("zone_id")
    everywhere = grid.withColumn("everywhere", F.sum("recent").over(of_slot))
    share = F.try_divide(F.sum("recent").over(of_zone), F.sum("everywhere").over(of_zone))
    usual = F.coalesce(share * F.try_divide("everywhere", "loaded"), F.lit(0.0))
    forecast = (F.col("recent") + prior_weeks * usual) / (F.col("loaded") + prior_weeks)
    midnight = F.date_add(F.lit(first_day), F.expr("cast(slot div 24 as int)")).cast("timestamp_ntz")
    return everywhere.select(
        "zone_id",
        (midnight + F.make_dt_interval(F.lit(0), F.col("slot") % 24)).alias("hour_start"),
        forecast.alias("forecast"),
        "pickups",
    )
