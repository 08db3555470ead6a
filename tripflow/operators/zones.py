"""Reports on taxi zones: travel times between them, and where cabs gather or run short."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.columns import calendar_date, trip_micros
from tripflow.schema import DROPOFF, PICKUP

# Zone ids that stand for an unknown place.
UNKNOWN_ZONES = (264, 265)
SHARING_MICROS = 5 * 60 * 1_000_000


def hour_start(ts: str) -> Column:
    """Start of the clock hour, without time zone."""
    return calendar_date(ts).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(ts))


def travel_times(fact: DataFrame) -> DataFrame:
    """Median and 90th percentile trip minutes per zone pair and hour of pickup.

    Exact: trips are first counted by duration, and a running total over the few distinct
    durations shows where half and nine tenths of them are reached.  Trips that don't end
    after they begin are left out.
    """
    group = ["pu_location_id", "do_location_id", "pickup_hour"]
    trips = fact.select(*group[:2], F.hour(PICKUP).alias("pickup_hour"), trip_micros(PICKUP, DROPOFF).alias("micros"))
    counts = trips.where("micros > 0").groupBy(*group, "micros").agg(F.count(F.lit(1)).alias("n"))
    pair = Window.partitionBy(*group)
    reached = F.sum("n").over(pair.orderBy("micros").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    totals = counts.select(*group, "micros", "n", reached.alias("reached"), F.sum("n").over(pair).alias("total"))

    def shortest(tenths: int) -> Column:
        return F.min(F.when(F.col("reached") * 10 >= F.col("total") * tenths, F.col("micros"))) / F.lit(60_000_000.0)

    return totals.groupBy(*group).agg(
        F.sum("n").alias("trips"), shortest(5).alias("median_minutes"), shortest(9).alias("p90_minutes")
    )


def hourly_balance(fact: DataFrame) -> DataFrame:
    """Departures and arrivals per zone and clock hour, and the running surplus of arrivals.

    A trip counts at its start and at its end; a side without zone or time is left out.
    Only hours cross the shuffle, not trips.
    """

    def event(zone: str, time: str, arrival: int) -> Column:
        return F.struct(F.col(zone).alias("zone_id"), hour_start(time).alias("hour_start"), F.lit(arrival).alias("arrival"))

    sides = F.array(event("pu_location_id", PICKUP, 0), event("do_location_id", DROPOFF, 1))
    events = fact.select(F.inline(sides)).where("zone_id is not null and hour_start is not null")
    hours = events.groupBy("zone_id", "hour_start").agg(
        F.count_if(F.col("arrival") == 0).alias("departures"), F.count_if(F.col("arrival") == 1).alias("arrivals")
    )
    until = Window.partitionBy("zone_id").orderBy("hour_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hours.withColumn("surplus", F.sum(F.col("arrivals") - F.col("departures")).over(until))


def joined_runs(spans: DataFrame, *group: str) -> DataFrame:
    """Per ``group``, ``spans`` of trips (``start``, ``end``, ``n``) with no gap over five minutes made one."""
    in_order = Window.partitionBy(*group).orderBy("start")
    near = trip_micros(F.lag("end").over(in_order), "start") <= SHARING_MICROS
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = spans.withColumn("begins", F.when(near, 0).otherwise(1)).withColumn("run", F.sum("begins").over(so_far))
    return runs.groupBy(*group, "run").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n").alias("n"))


def shareable_rides(fact: DataFrame) -> DataFrame:
    """How many pairs of trips between the same two zones could have shared a cab.

    Two trips can share if their pickups are at most five minutes apart; a trip shares with
    one other.  Sorted by pickup, the trips fall into runs without a longer gap, and in each
    run neighbours pair up until at most one is left over, so no other choice gives more pairs.
    Runs are found day by day and then joined across midnight: a day has few of them, however
    many trips a busy pair of zones has.
    Trips with an unknown zone are left out; one without a pickup time shares with none.
    """
    pair = ["pu_location_id", "do_location_id"]
    known = fact.where(" and ".join(f"{zone} is not null and {zone} not in {UNKNOWN_ZONES}" for zone in pair))
    starts = known.groupBy(*pair, F.col(PICKUP).alias("start")).agg(F.count(F.lit(1)).alias("n"))
    days = joined_runs(starts.withColumns({"end": F.col("start"), "day": calendar_date("start")}), *pair, "day")
    timed = F.when(F.col("start").isNotNull(), F.col("n")).otherwise(0)
    runs = joined_runs(days, *pair).withColumn("timed", timed)
    return runs.groupBy(*pair).agg(F.sum("n").alias("trips"), F.sum(F.expr("timed div 2")).alias("shared_pairs"))
