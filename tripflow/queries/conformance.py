"""Reading, conforming and routing source rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import profiles
from tripflow.operators.conform import conform_trips as conform_one
from tripflow.operators.dedup import deduplicate
from tripflow.operators.windows import filter_window, route_rows, window_bounds, with_load_date
from tripflow.queries import sql_parts as sql
from tripflow.queries.tables import FIRST_RUN, LAST_RUN, conformed, source_tables
from tripflow.schema import FILE_MONTH
from tripflow.sources.validate import source_schema_report


def conform_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source row of both layouts as a 20-column fact row; nothing filtered."""
    return conformed(spark, tables_dir)


def scan_month(spark: SparkSession, tables_dir: str, month: str = "2021-12") -> DataFrame:
    """One month's file, every delivery, conformed; strays and repeats kept."""
    alt = source_tables(spark, tables_dir)["trip_records_alt"]
    return conform_one(alt.where(F.col(FILE_MONTH) == month), source="trip_records_alt")


def validate_source_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required columns found (name and type as stored) or missing, per source."""
    return source_schema_report(spark, source_tables(spark, tables_dir))


def filter_one_window(spark: SparkSession, tables_dir: str, run_date: str = "2021-06-30") -> DataFrame:
    """Conformed rows with pickup in one run date's window, from any file."""
    start, end = window_bounds(run_date)
    return filter_window(conformed(spark, tables_dir), start, end)


def assign_load_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conformed row tagged with the run date of its pickup's window."""
    return with_load_date(conformed(spark, tables_dir))


def route_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows each 2021 run would stage under the one-file-per-run rule."""
    return route_rows(conformed(spark, tables_dir), FIRST_RUN, LAST_RUN)


def route_year_adjacent_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows each 2021 run would stage when a window also reads the next month's file."""
    return route_rows(conformed(spark, tables_dir), FIRST_RUN, LAST_RUN, adjacent_files=True)


def dedup_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct staged rows of all 2021 windows."""
    return deduplicate(route_year(spark, tables_dir))


def stray_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (file month, pickup month) pair that disagree."""
    frames = [df.select("tpep_pickup_datetime", FILE_MONTH) for df in source_tables(spark, tables_dir).values()]
    return profiles.stray_rows(frames[0].unionByName(frames[1]))


# DuckDB statements of what each query returns, over views of the same tables.
_CONFORMED = "WITH " + sql.conformed_cte() + "\n"
_STAGED = "WITH " + sql.conformed_cte() + ",\n" + sql.staged_cte() + "\n"

CONFORM_TRIPS_SQL = _CONFORMED + f"SELECT {sql.FACT_COLUMNS_SQL} FROM conformed"

SCAN_MONTH_SQL = (
    "WITH " + sql.conformed_one_cte("trip_records_alt") + "\n"
    f"SELECT {sql.FACT_COLUMNS_SQL} FROM conformed WHERE trip_period = '2021-12'"
)

FILTER_WINDOW_SQL = (
    _CONFORMED + f"SELECT {sql.FACT_COLUMNS_SQL} FROM conformed WHERE {sql.window_predicate('2021-06-30')}"
)

ASSIGN_LOAD_WINDOW_SQL = _CONFORMED + f"SELECT {sql.FACT_COLUMNS_SQL}, {sql.RUN_DATE} AS load_date FROM conformed"

ROUTE_ROWS_SQL = _STAGED + f"SELECT {sql.FACT_COLUMNS_SQL}, load_date FROM staged"

ROUTE_ROWS_ADJACENT_FILES_SQL = (
    "WITH "
    + sql.conformed_cte()
    + ",\n"
    + sql.staged_cte(adjacent_files=True)
    + f"\nSELECT {sql.FACT_COLUMNS_SQL}, load_date FROM staged"
)

DEDUP_TRIPS_SQL = _STAGED + f"SELECT DISTINCT {sql.FACT_COLUMNS_SQL}, load_date FROM staged"

STRAY_ROWS_SQL = """
SELECT file_month, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS n
FROM (
  SELECT file_month, tpep_pickup_datetime FROM trip_records
  UNION ALL
  SELECT file_month, tpep_pickup_datetime FROM trip_records_alt
)
WHERE tpep_pickup_datetime IS NOT NULL
GROUP BY 1, 2
HAVING file_month <> pickup_month
"""
