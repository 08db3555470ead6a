"""Data-quality reports over the source files and the fact table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import profiles
from tripflow.operators.windows import route_rows
from tripflow.queries import sql_parts as sql
from tripflow.queries.tables import FIRST_RUN, LAST_RUN, conformed, fact_after_backfill, source_tables
from tripflow.schema import FACT_COLUMNS, LOAD_DATE, SOURCE_TRIP_COLUMNS
from tripflow.sources.validate import resolve_columns


def duplicate_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated rows per source table and file month."""
    frames = [profiles.duplicate_profile(df, name) for name, df in source_tables(spark, tables_dir).items()]
    return reduce(DataFrame.unionByName, frames)


def null_nan_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL and NaN counts of every required trip column, per source file."""
    frames = []
    for name, df in source_tables(spark, tables_dir).items():
        stored = resolve_columns(df, SOURCE_TRIP_COLUMNS, name)
        frames.append(profiles.null_nan_profile(df, name, [stored[c] for c in SOURCE_TRIP_COLUMNS]))
    return reduce(DataFrame.unionByName, frames)


def near_duplicates_after_rounding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trip period: staged rows, distinct rows with source fares, distinct
    rows with whole-unit fares.

    The staged rows are routed once, keeping both fares side by side; each
    distinct count collapses copies on the map side first.
    """
    rows = conformed(spark, tables_dir, round_fares=False)
    staged = route_rows(rows, FIRST_RUN, LAST_RUN).select(
        *FACT_COLUMNS, LOAD_DATE, F.round("fare_amount", 0).alias("_rounded")
    )
    others = [c for c in FACT_COLUMNS if c not in ("fare_amount", "trip_period")] + [LOAD_DATE]
    exact = staged.groupBy("trip_period", *others, "fare_amount", "_rounded").agg(F.count(F.lit(1)).alias("_n"))
    rounded = exact.groupBy("trip_period", *others, "_rounded").agg(
        F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_exact")
    )
    return rounded.groupBy("trip_period").agg(
        F.sum("_n").cast("bigint").alias("staged_rows"),
        F.sum("_exact").cast("bigint").alias("distinct_unrounded"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rounded"),
    )


def negative_values_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Implausible durations, fares and passenger counts per trip period after
    the year backfill."""
    return profiles.negative_values_profile(fact_after_backfill(spark, tables_dir))


def delivery_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file delivery: rows, rows in its month's run windows, first or re-publication."""
    frames = [
        df.select("tpep_pickup_datetime", "file_month", "delivered_at")
        for df in source_tables(spark, tables_dir).values()
    ]
    return profiles.delivery_profile(reduce(DataFrame.unionByName, frames), str(FIRST_RUN), str(LAST_RUN))


def daily_vs_monthly_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips by file month against trips by pickup month after the year backfill."""
    return profiles.period_reconciliation(fact_after_backfill(spark, tables_dir))


def approx_duration_quantiles_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile trip minutes per pickup date."""
    return profiles.duration_quantiles(fact_after_backfill(spark, tables_dir))


def approx_fare_quantiles_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate fare quartiles per file month."""
    return profiles.fare_quartiles(fact_after_backfill(spark, tables_dir))


def approx_distinct_pickup_zones_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct pickup zones per pickup date."""
    return profiles.distinct_pickup_zones(fact_after_backfill(spark, tables_dir))


# DuckDB statements of what each query returns, over views of the same tables.
_AFTER = sql.backfilled_prefix()

DUPLICATE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS source_table, file_month, CAST(sum(c) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(c) - count(*) AS BIGINT) AS repeated
FROM (SELECT *, count(*) AS c FROM {t} GROUP BY ALL) GROUP BY file_month"""
    for t in ("trip_records", "trip_records_alt")
)

# Required trip columns as each layout stores them, and which are floating.
_STORED_TRIP_COLUMNS = {
    "trip_records": [
        ("VendorID", False), ("tpep_pickup_datetime", False), ("tpep_dropoff_datetime", False),
        ("passenger_count", True), ("trip_distance", True), ("RatecodeID", True),
        ("store_and_fwd_flag", False), ("PULocationID", False), ("DOLocationID", False),
        ("payment_type", False), ("fare_amount", True), ("extra", True), ("mta_tax", True),
        ("tip_amount", True), ("tolls_amount", True), ("improvement_surcharge", True),
        ("total_amount", True), ("congestion_surcharge", True), ("airport_fee", True),
    ],
    "trip_records_alt": [
        ("VendorID", False), ("tpep_pickup_datetime", False), ("tpep_dropoff_datetime", False),
        ("passenger_count", False), ("trip_distance", True), ("RatecodeID", False),
        ("Store_and_fwd_flag", False), ("PULocationID", False), ("DOLocationID", False),
        ("payment_type", False), ("fare_amount", True), ("extra", True), ("mta_tax", True),
        ("tip_amount", True), ("tolls_amount", True), ("improvement_surcharge", True),
        ("total_amount", True), ("congestion_surcharge", True), ("Airport_fee", True),
    ],
}



def _nan_count(column: str, floating: bool) -> str:
    return f"count(*) FILTER (WHERE {sql.is_nan(column)})" if floating else "CAST(0 AS BIGINT)"


NULL_NAN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS source_table, file_month, '{c}' AS column_name,
       count(*) FILTER (WHERE "{c}" IS NULL) AS nulls, {_nan_count(f'"{c}"', floating)} AS nans
FROM {t} GROUP BY file_month"""
    for t, cols in _STORED_TRIP_COLUMNS.items()
    for c, floating in cols
)

NEAR_DUPLICATES_AFTER_ROUNDING_SQL = (
    "WITH "
    + sql.conformed_cte(round_fares=False)
    + ",\n"
    + sql.staged_cte()
    + f"""
SELECT trip_period, count(*) AS staged_rows,
       (SELECT count(*) FROM (SELECT DISTINCT {sql.FACT_COLUMNS_SQL}, load_date FROM staged s2 WHERE s2.trip_period = s.trip_period)) AS distinct_unrounded,
       (SELECT count(*) FROM (SELECT DISTINCT {sql.FACT_COLUMNS_SQL.replace('fare_amount', 'round(fare_amount)')}, load_date FROM staged s3 WHERE s3.trip_period = s.trip_period)) AS distinct_rounded
FROM staged s GROUP BY trip_period
"""
)

NEGATIVE_VALUES_PROFILE_SQL = (
    _AFTER
    + """SELECT trip_period, count(*) AS rows,
       count(*) FILTER (WHERE tpep_dropoff_datetime < tpep_pickup_datetime) AS negative_duration,
       count(*) FILTER (WHERE tpep_dropoff_datetime = tpep_pickup_datetime) AS zero_duration,
       count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) AS null_dropoff,
       count(*) FILTER (WHERE fare_amount < 0) AS negative_fare,
       count(*) FILTER (WHERE passenger_count = 0) AS zero_passenger,
       count(*) FILTER (WHERE passenger_count IS NULL) AS null_passenger
FROM fact GROUP BY trip_period"""
)

DELIVERY_PROFILE_SQL = f"""
WITH src AS (
  SELECT file_month, delivered_at, tpep_pickup_datetime FROM trip_records
  UNION ALL
  SELECT file_month, delivered_at, tpep_pickup_datetime FROM trip_records_alt
)
SELECT file_month, delivered_at, count(*) AS rows,
       count(*) FILTER (WHERE {sql.RUN_DATE} BETWEEN {sql.FIRST_RUN_SQL} AND {sql.LAST_RUN_SQL}
                        AND strftime({sql.RUN_DATE}, '%Y-%m') = file_month) AS in_month_windows,
       delivered_at = min(delivered_at) OVER (PARTITION BY file_month) AS first_delivery
FROM src GROUP BY file_month, delivered_at
"""

DAILY_VS_MONTHLY_RECONCILIATION_SQL = (
    _AFTER
    + """, by_file AS (SELECT trip_period AS month, count(*) AS n FROM fact GROUP BY 1),
by_pickup AS (SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS month, count(*) AS n FROM fact
              WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1)
SELECT coalesce(f.month, p.month) AS month, CAST(coalesce(f.n, 0) AS BIGINT) AS by_file_month,
       CAST(coalesce(p.n, 0) AS BIGINT) AS by_pickup_month,
       CAST(coalesce(f.n, 0) - coalesce(p.n, 0) AS BIGINT) AS difference
FROM by_file f FULL JOIN by_pickup p ON f.month = p.month"""
)
