"""Keys and zone reports over the fact table after the year backfill."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators.forecast import zone_demand
from tripflow.operators.keys import key_rows
from tripflow.operators import profiles, zones
from tripflow.operators.zones import hourly_balance, travel_times
from tripflow.queries import sql_parts as sql
from tripflow.queries.tables import conformed, fact_after_backfill
from tripflow.schema import DOUBLE_COLUMNS, INT_COLUMNS


def key_fact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip with a surrogate key, so that single rows can be named, joined and corrected."""
    return key_rows(fact_after_backfill(spark, tables_dir))


def zone_pair_travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long a ride between two zones usually takes, and in bad traffic, by hour of pickup."""
    return travel_times(fact_after_backfill(spark, tables_dir))


def zone_hourly_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour by hour where cabs gather and where they run short."""
    return hourly_balance(fact_after_backfill(spark, tables_dir))


def shareable_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many rides could have been shared: same two zones, pickups at most five minutes apart."""
    return zones.shareable_rides(fact_after_backfill(spark, tables_dir))


def file_month_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which columns of a monthly file look different from the month before, to notice a faulty feed."""
    return profiles.file_month_drift(conformed(spark, tables_dir))


def forecast_zone_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many trips will start in each zone and hour of the week from 13 December, to send cabs ahead."""
    return zone_demand(fact_after_backfill(spark, tables_dir), dt.date(2021, 12, 13))


# DuckDB statements of what each report returns, over views of the same tables.
ZONE_PAIR_TRAVEL_TIMES_SQL = (
    sql.backfilled_prefix()
    + """, trips AS (
  SELECT pu_location_id, do_location_id, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
         date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 60000000.0 AS minutes
  FROM fact WHERE tpep_dropoff_datetime > tpep_pickup_datetime
)
SELECT pu_location_id, do_location_id, pickup_hour, count(*) AS trips,
       CAST(quantile_disc(minutes, 0.5) AS DOUBLE) AS median_minutes,
       CAST(quantile_disc(minutes, 0.9) AS DOUBLE) AS p90_minutes
FROM trips GROUP BY 1, 2, 3
"""
)

ZONE_HOURLY_BALANCE_SQL = (
    sql.backfilled_prefix()
    + """, sides AS (
  SELECT pu_location_id AS zone_id, date_trunc('hour', tpep_pickup_datetime) AS hour_start, 1 AS out, 0 AS came FROM fact
  UNION ALL
  SELECT do_location_id, date_trunc('hour', tpep_dropoff_datetime), 0, 1 FROM fact
),
hours AS (
  SELECT zone_id, CAST(hour_start AS TIMESTAMP) AS hour_start, sum(out) AS departures, sum(came) AS arrivals
  FROM sides WHERE zone_id IS NOT NULL AND hour_start IS NOT NULL GROUP BY 1, 2
)
SELECT zone_id, hour_start, CAST(departures AS BIGINT) AS departures, CAST(arrivals AS BIGINT) AS arrivals,
       CAST(sum(arrivals - departures) OVER (PARTITION BY zone_id ORDER BY hour_start) AS BIGINT) AS surplus
FROM hours
"""
)

SHAREABLE_RIDES_SQL = (
    sql.backfilled_prefix()
    + """, gaps AS (
  SELECT pu_location_id, do_location_id, tpep_pickup_datetime AS at,
         row_number() OVER trips AS nth,
         coalesce(tpep_pickup_datetime > lag(tpep_pickup_datetime) OVER trips + INTERVAL 5 MINUTE, true) AS begins
  FROM fact WHERE pu_location_id NOT IN (264, 265) AND do_location_id NOT IN (264, 265)
  WINDOW trips AS (PARTITION BY pu_location_id, do_location_id ORDER BY tpep_pickup_datetime)
),
runs AS (
  SELECT pu_location_id, do_location_id,
         lead(nth) OVER (PARTITION BY pu_location_id, do_location_id ORDER BY nth) AS next_begin, nth
  FROM gaps WHERE begins
),
totals AS (SELECT pu_location_id, do_location_id, count(*) AS trips FROM gaps GROUP BY 1, 2)
SELECT pu_location_id, do_location_id, any_value(trips) AS trips,
       CAST(sum((coalesce(next_begin, trips + 1) - nth) // 2) AS BIGINT) AS shared_pairs
FROM runs JOIN totals USING (pu_location_id, do_location_id) GROUP BY 1, 2
"""
)

FILE_MONTH_DRIFT_SQL = (
    "WITH "
    + sql.conformed_cte()
    + ",\ncells AS (\n"
    + "\nUNION ALL\n".join(
        f"SELECT trip_period AS month, '{name}' AS column_name, CAST({name} AS DOUBLE) AS value FROM conformed"
        for name in sorted(INT_COLUMNS | DOUBLE_COLUMNS)
    )
    + """
),
months AS (
  SELECT trip_period, lag(trip_period) OVER (ORDER BY trip_period) AS previous_period
  FROM (SELECT DISTINCT trip_period FROM conformed)
),
pairs AS (
  SELECT trip_period, previous_period, column_name, value, month = trip_period AS now
  FROM months JOIN cells ON month = trip_period OR month = previous_period WHERE previous_period IS NOT NULL
),
shares AS (
  SELECT *, count(value) FILTER (now) OVER up_to / nullif(count(value) FILTER (now) OVER whole, 0)
          - count(value) FILTER (NOT now) OVER up_to / nullif(count(value) FILTER (NOT now) OVER whole, 0) AS apart
  FROM pairs
  WINDOW whole AS (PARTITION BY trip_period, column_name), up_to AS (PARTITION BY trip_period, column_name ORDER BY value)
)
SELECT trip_period, column_name, previous_period,
       avg(CAST(value IS NULL AS INTEGER)) FILTER (now) AS null_share,
       avg(CAST(value IS NULL AS INTEGER)) FILTER (NOT now) AS previous_null_share,
       max(abs(apart)) AS distance
FROM shares GROUP BY 1, 2, 3
"""
)
