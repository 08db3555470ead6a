"""Summaries of the fact table and their building blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.columns import calendar_date
from tripflow.operators import rollups
from tripflow.operators.rollups import DAILY, MONTHLY
from tripflow.plans.guard import loaded_run_dates
from tripflow.plans.load import plan_appends
from tripflow.queries import sql_parts as sql
from tripflow.queries.tables import (
    FIRST_RUN,
    LAST_RUN,
    conformed,
    existing_fact,
    fact_after_backfill,
    fresh_tables,
)
from tripflow.schema import PICKUP, SUMMARY_COLUMNS


def enrich_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fact row after the year backfill with date, minutes, flags and surcharge."""
    return rollups.enrich(fact_after_backfill(spark, tables_dir))


def period_metrics_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily metrics after the year backfill, without the payment winner."""
    return rollups.period_metrics(fact_after_backfill(spark, tables_dir), DAILY)


def period_metrics_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly metrics after the year backfill, without the payment winner."""
    return rollups.period_metrics(fact_after_backfill(spark, tables_dir), MONTHLY)


def payment_type_counts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows per pickup date and payment type, NULL type included."""
    return rollups.payment_counts(fact_after_backfill(spark, tables_dir), DAILY)


def payment_ranks_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment types ranked by frequency within each pickup date."""
    return rollups.payment_ranks(fact_after_backfill(spark, tables_dir), DAILY)


def top_payment_type_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every payment type tied for most rows on each pickup date."""
    return rollups.most_frequent(fact_after_backfill(spark, tables_dir), DAILY)


def top_payment_type_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every payment type tied for most rows in each file month."""
    return rollups.most_frequent(fact_after_backfill(spark, tables_dir), MONTHLY)


def metrics_with_top_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily metrics joined to the daily winners, one row per tied winner."""
    fact = fact_after_backfill(spark, tables_dir)
    return rollups.attach_most_frequent(
        rollups.period_metrics(fact, DAILY), rollups.most_frequent(fact, DAILY)
    )


def tied_payment_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup dates whose most used payment type is a tie."""
    return rollups.tied_periods(fact_after_backfill(spark, tables_dir), DAILY)


def _stored_summary(spark: SparkSession, label: str, fact: DataFrame, grain: str) -> DataFrame:
    _, store = fresh_tables(spark, label)
    store.replace(**{grain: rollups.summarize(fact, grain)})
    return store.read_grain(grain)


def daily_trips_after_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily summary table, reloaded over the fact table after the year backfill."""
    return _stored_summary(spark, "daily_trips", fact_after_backfill(spark, tables_dir), DAILY)


def monthly_trips_after_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly summary table, reloaded over the fact table after the year backfill."""
    return _stored_summary(spark, "monthly_trips", fact_after_backfill(spark, tables_dir), MONTHLY)


def refresh_daily_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily summary table, reloaded over the fact table as it stands."""
    return _stored_summary(spark, "daily_trips", existing_fact(spark, tables_dir), DAILY)


def refresh_monthly_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly summary table, reloaded over the fact table as it stands."""
    return _stored_summary(spark, "monthly_trips", existing_fact(spark, tables_dir), MONTHLY)


def daily_exact_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily summary after a year backfill that keeps fares to the cent."""
    return rollups.daily(fact_after_backfill(spark, tables_dir, round_fares=False))


def daily_adjacent_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily summary after a year backfill whose month-end windows also read
    the next month's file."""
    return rollups.daily(fact_after_backfill(spark, tables_dir, adjacent_files=True))


def refresh_summaries_one_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both summaries rebuilt together from one scan, written in one job, read back."""
    fact = fact_after_backfill(spark, tables_dir)
    _, store = fresh_tables(spark, "summaries")
    daily, monthly = rollups.summarize_both(fact)
    store.replace(daily=daily, monthly=monthly)
    return store.read().select("grain", *SUMMARY_COLUMNS)


def _merged(spark: SparkSession, tables_dir: str, grain: str) -> DataFrame:
    """Start from the summary of the existing fact table, then upsert only the
    periods the year backfill's new rows touch."""
    before = existing_fact(spark, tables_dir)
    loaded = loaded_run_dates(before, FIRST_RUN, LAST_RUN)
    appended = plan_appends(conformed(spark, tables_dir), FIRST_RUN, LAST_RUN, loaded)
    _, store = fresh_tables(spark, f"{grain}_merge")
    store.replace(**{grain: rollups.summarize(before, grain)})
    key = calendar_date(PICKUP) if grain == DAILY else F.col("trip_period")
    touched = appended.select(key.alias("date")).distinct()
    after = before.unionByName(appended)
    # Touched periods number at most the days (or months) of the backfill
    # range, so the key set is broadcast to pick their fact rows.
    rows = after.join(F.broadcast(touched), key == touched["date"], "left_semi")
    store.merge(grain, rollups.summarize(rows, grain), touched)
    return store.read_grain(grain)


def daily_summary_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily summary upserted for the pickup dates the year backfill touched."""
    return _merged(spark, tables_dir, DAILY)


def monthly_summary_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly summary upserted for the file months the year backfill touched."""
    return _merged(spark, tables_dir, MONTHLY)


# DuckDB statements of what each query returns, over views of the same tables.
_AFTER = sql.backfilled_prefix()
_DAY = "CAST(tpep_pickup_datetime AS DATE)"

ENRICH_TRIPS_SQL = (
    _AFTER
    + f"""SELECT {sql.FACT_COLUMNS_SQL}, load_date,
       {_DAY} AS date,
       date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 60000000.0 AS trip_duration_minutes,
       CASE WHEN airport_fee > 0 THEN 1 ELSE 0 END AS is_trip_using_airport,
       CASE WHEN tip_amount > 0 THEN 1 ELSE 0 END AS is_receiving_tip,
       improvement_surcharge + congestion_surcharge AS all_surcharge
FROM fact"""
)



def _metrics_sql(key: str) -> str:
    return (
        _AFTER
        + f""", base AS (
  SELECT *, {key} AS date,
         date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 60000000.0 AS dur
  FROM fact
)
SELECT date, count(*) AS num_trips, sum(dur) AS total_duration, avg(dur) AS avg_duration,
       CAST(sum(passenger_count) AS BIGINT) AS total_passenger, avg(passenger_count) AS avg_passenger,
       sum(fare_amount) AS total_fares, avg(fare_amount) AS avg_fares,
       count(*) FILTER (WHERE tip_amount > 0) AS count_tips, sum(tip_amount) AS total_tips,
       avg(tip_amount) AS avg_tips, sum(improvement_surcharge + congestion_surcharge) AS total_surcharges,
       count(*) FILTER (WHERE airport_fee > 0) AS count_to_airport, sum(airport_fee) AS total_airport_fee
FROM base GROUP BY date
"""
    )


PERIOD_METRICS_DAILY_SQL = _metrics_sql(_DAY)
PERIOD_METRICS_MONTHLY_SQL = _metrics_sql("trip_period")

PAYMENT_TYPE_COUNTS_DAILY_SQL = _AFTER + f"SELECT {_DAY} AS date, payment_type, count(*) AS n FROM fact GROUP BY 1, 2"

PAYMENT_RANKS_DAILY_SQL = (
    _AFTER
    + f"""SELECT date, payment_type, n, CAST(rank() OVER (PARTITION BY date ORDER BY n DESC) AS INTEGER) AS payment_rank
FROM (SELECT {_DAY} AS date, payment_type, count(*) AS n FROM fact GROUP BY 1, 2)"""
)


def _top_sql(key: str) -> str:
    return (
        _AFTER
        + f"""SELECT date, payment_type AS most_payment_type FROM (
  SELECT date, payment_type, rank() OVER (PARTITION BY date ORDER BY n DESC) AS r
  FROM (SELECT {key} AS date, payment_type, count(*) AS n FROM fact GROUP BY 1, 2)
) WHERE r = 1"""
    )


TOP_PAYMENT_TYPE_DAILY_SQL = _top_sql(_DAY)
TOP_PAYMENT_TYPE_MONTHLY_SQL = _top_sql("trip_period")

TIED_PAYMENT_DAYS_SQL = (
    _AFTER
    + f"""SELECT date, count(*) AS n_winners, max(n) AS top_count FROM (
  SELECT date, n, rank() OVER (PARTITION BY date ORDER BY n DESC) AS r
  FROM (SELECT {_DAY} AS date, payment_type, count(*) AS n FROM fact GROUP BY 1, 2)
) WHERE r = 1 GROUP BY date HAVING count(*) > 1"""
)
