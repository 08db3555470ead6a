"""Inputs of the ready-made jobs: the trip tables of one folder."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators.conform import conform_sources
from tripflow.plans.guard import loaded_run_dates
from tripflow.plans.load import plan_appends
from tripflow.schema import FILE_MONTH, STORED_FACT_COLUMNS
from tripflow.session import new_work_dir
from tripflow.sinks.fact import FactTable
from tripflow.sinks.summary import SummaryStore
from tripflow.sources.trips import read_trip_table

SOURCE_TABLES = ("trip_records", "trip_records_alt")
FACT_TABLE = "loaded_trips"

# The deployment's schedule: one run per day of 2021.
FIRST_RUN = dt.date(2021, 1, 1)
LAST_RUN = dt.date(2021, 12, 31)


def source_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The monthly source tables, by name, in their stored layouts."""
    return {name: read_trip_table(spark, f"{tables_dir}/{name}.parquet") for name in SOURCE_TABLES}


def month_index(sources: dict[str, DataFrame]) -> DataFrame:
    """The ``file_month`` column of every source, for checking that months exist."""
    return reduce(DataFrame.unionByName, [df.select(FILE_MONTH) for df in sources.values()])


def conformed(
    spark: SparkSession, tables_dir: str, *, round_fares: bool = True, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Every source row of both layouts, conformed to the fact layout."""
    return conform_sources(source_tables(spark, tables_dir), round_fares=round_fares, keep=keep)


def existing_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table as it stood before the jobs, with ``load_date``."""
    return spark.read.parquet(f"{tables_dir}/{FACT_TABLE}.parquet").select(*STORED_FACT_COLUMNS)


def fact_after_backfill(
    spark: SparkSession,
    tables_dir: str,
    *,
    round_fares: bool = True,
    adjacent_files: bool = False,
    first: dt.date = FIRST_RUN,
    last: dt.date = LAST_RUN,
) -> DataFrame:
    """The fact table a year backfill leaves, as a lazy plan with no writes:
    the existing rows plus the distinct staged rows of every unloaded window."""
    fact = existing_fact(spark, tables_dir)
    loaded = loaded_run_dates(fact, first, last)
    rows = conformed(spark, tables_dir, round_fares=round_fares)
    return fact.unionByName(plan_appends(rows, first, last, loaded, adjacent_files=adjacent_files))


def fresh_tables(spark: SparkSession, label: str, tables_dir: str | None = None) -> tuple[FactTable, SummaryStore]:
    """A new fact table and summary store in a fresh shared folder, the fact
    table seeded with ``loaded_trips`` when ``tables_dir`` is given."""
    root = new_work_dir(spark, label)
    fact = FactTable(spark, f"{root}/raw_trip_data").ensure()
    if tables_dir is not None:
        fact.seed(existing_fact(spark, tables_dir))
    return fact, SummaryStore(spark, f"{root}/trip_summaries").ensure()
