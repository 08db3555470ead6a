"""Time windows of the daily load.

A run for date D stages the trips with pickup in ``[D 23:00, D+1 23:00)``
(start inclusive, end exclusive, no time zone).  Rather than looping over run
dates, the operators tag every row with the run date of the window holding
its pickup (``load_date``) and select whole ranges of run dates at once.

Routing follows the one-file-per-run rule: a run reads only the file of its
own month, so a row of file month M is staged only for run dates in M.  With
``adjacent_files=True`` a window also takes the rows of the file of the month
it ends in, which recovers the first 23 hours of each month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.columns import month_key, run_date_of, to_ntz
from tripflow.schema import LOAD_DATE, PICKUP, STORED_FACT_COLUMNS

DateLike = str | dt.date


def as_date(d: DateLike) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def run_dates(first: DateLike, last: DateLike) -> list[dt.date]:
    """Every run date from ``first`` to ``last`` inclusive."""
    first, last = as_date(first), as_date(last)
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def months_of(first: DateLike, last: DateLike, adjacent_files: bool = False) -> list[str]:
    """File months a range of runs reads, ``yyyy-MM``, ascending."""
    first, last = as_date(first), as_date(last)
    if adjacent_files:
        last = last + dt.timedelta(days=1)
    out, d = [], first.replace(day=1)
    while d <= last:
        out.append(d.strftime("%Y-%m"))
        d = (d + dt.timedelta(days=32)).replace(day=1)
    return out


def filter_window(df: DataFrame, start: str | dt.datetime, end: str | dt.datetime) -> DataFrame:
    """Rows with ``start <= pickup < end``; NULL pickups never match."""
    return df.where((F.col(PICKUP) >= to_ntz(start)) & (F.col(PICKUP) < to_ntz(end)))


def window_bounds(run_date: DateLike) -> tuple[dt.datetime, dt.datetime]:
    """``(D 23:00, D+1 23:00)`` of a run date."""
    d = as_date(run_date)
    start = dt.datetime(d.year, d.month, d.day, 23)
    return start, start + dt.timedelta(days=1)


def with_load_date(df: DataFrame) -> DataFrame:
    """Add ``load_date``: the run date whose window contains the pickup."""
    return df.withColumn(LOAD_DATE, run_date_of(PICKUP))


def route_rows(
    conformed: DataFrame, first: DateLike, last: DateLike, *, adjacent_files: bool = False
) -> DataFrame:
    """Rows each run from ``first`` to ``last`` would stage, tagged with ``load_date``.

    Keeps a row when its window's run date lies in the range and its file
    month is that run date's month (or, with ``adjacent_files``, the month of
    the day after).  Repeated rows are kept.  The ``trip_period`` predicate is
    stated first so that it can prune the scan of month-tagged sources.
    """
    first, last = as_date(first), as_date(last)
    months = months_of(first, last, adjacent_files)
    tagged = with_load_date(conformed.where(F.col("trip_period").isin(months)))
    own_month = F.col("trip_period") == month_key(F.col(LOAD_DATE))
    if adjacent_files:
        own_month = own_month | (F.col("trip_period") == month_key(F.date_add(F.col(LOAD_DATE), 1)))
    return tagged.where(F.col(LOAD_DATE).between(F.lit(first), F.lit(last)) & own_month).select(
        *STORED_FACT_COLUMNS, *[c for c in tagged.columns if c not in STORED_FACT_COLUMNS]
    )


def extract_window(conformed: DataFrame, run_date: DateLike, *, adjacent_files: bool = False) -> DataFrame:
    """The staged rows of one run: its window, from its own month's file."""
    return route_rows(conformed, run_date, run_date, adjacent_files=adjacent_files)
