"""The load-once guard.

A window is loaded when the fact table holds any row whose pickup lies in it;
the guard is judged on pickup times, not on the ``load_date`` column, so rows
from any writer count.  One row in a window skips the whole window (all or
nothing), and an empty window is never marked loaded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.columns import run_date_of
from tripflow.operators.windows import DateLike, as_date
from tripflow.schema import PICKUP


def run_date_calendar(spark: SparkSession, first: DateLike, last: DateLike) -> DataFrame:
    """One row per run date in the range (column ``run_date``)."""
    first, last = as_date(first), as_date(last)
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias("run_date")
    )


def window_row_counts(fact: DataFrame, first: DateLike, last: DateLike) -> DataFrame:
    """Fact rows per window whose run date is in the range; windows with rows only.

    Reads the pickup column alone and aggregates on the map side, so at most
    one row per run date leaves each task.
    """
    first, last = as_date(first), as_date(last)
    d = run_date_of(PICKUP)
    return (
        fact.select(d.alias("run_date"))
        .where(F.col("run_date").between(F.lit(first), F.lit(last)))
        .groupBy("run_date")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def count_loaded(spark: SparkSession, fact: DataFrame, first: DateLike, last: DateLike) -> DataFrame:
    """Every run date in the range with its fact row count and loaded flag."""
    counts = window_row_counts(fact, first, last)
    return (
        run_date_calendar(spark, first, last)
        .join(counts, "run_date", "left")
        .select("run_date", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
        .withColumn("loaded", F.col("n") > 0)
    )


def loaded_run_dates(fact: DataFrame, first: DateLike, last: DateLike) -> set[dt.date]:
    """Run dates in the range whose window holds a fact row.

    The result has at most one entry per run date in the range, a bound set by
    the arguments rather than by the data, so it is safe to bring to the
    driver and to reuse as an ``IN`` filter.
    """
    return {r[0] for r in window_row_counts(fact, first, last).select("run_date").collect()}
