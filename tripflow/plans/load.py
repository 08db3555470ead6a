"""Guarded loads of trip windows into the fact table.

``backfill`` loads a range of run dates in one job: rows are routed to
windows with ``route_rows``, windows the guard finds loaded are dropped with
an ``IN`` filter on ``load_date``, the rest are made distinct and appended.
Windows are disjoint and pickup is one of the compared columns, so one
``distinct`` over many windows gives the same rows as one per window, and the
result equals running ``load_window`` day by day in any order.

The source is read once.  A load's rows count from the moment the fact table's journal has
them, all at once.  A load that is stopped before that changes nothing.  Loads may run at the
same time: of two that find a window empty one counts there, and the other reports it as skipped.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.conform import conform_trips
from tripflow.operators.dedup import deduplicate, without_known
from tripflow.operators.rollups import summarize_sums
from tripflow.operators.windows import DateLike, as_date, months_of, route_rows, run_dates
from tripflow.plans.guard import loaded_run_dates
from tripflow.schema import LOAD_DATE, STORED_FACT_COLUMNS
from tripflow.sinks.fact import FactTable
from tripflow.sinks.summary import SummaryStore
from tripflow.sources.trips import read_month_files, require_months


@dataclass
class LoadReport:
    """What a load did: the run dates it found loaded and those it appended to."""

    skipped: list[dt.date] = field(default_factory=list)
    loaded: list[dt.date] = field(default_factory=list)


def conform_month_files(
    spark: SparkSession, base: str, months: list[str], *, round_fares: bool = True
) -> DataFrame:
    """Fact rows of the given months' files, whatever types each file stores; input of the loads."""
    files = read_month_files(spark, base, months)
    parts = (conform_trips(rows, round_fares=round_fares, source=month) for month, rows in files.items())
    return reduce(DataFrame.unionByName, parts)


def plan_appends(
    conformed: DataFrame,
    first: DateLike,
    last: DateLike,
    loaded: set[dt.date],
    *,
    adjacent_files: bool = False,
) -> DataFrame:
    """Distinct staged rows of every unloaded window in the range, with ``load_date``."""
    staged = route_rows(conformed, first, last, adjacent_files=adjacent_files)
    if loaded:
        staged = staged.where(~F.col(LOAD_DATE).isin(sorted(loaded)))
    return deduplicate(staged)


def _month_chunks(first: dt.date, last: dt.date) -> list[tuple[dt.date, dt.date]]:
    chunks: list[tuple[dt.date, dt.date]] = []
    for d in run_dates(first, last):
        if chunks and chunks[-1][0].strftime("%Y-%m") == d.strftime("%Y-%m"):
            chunks[-1] = (chunks[-1][0], d)
        else:
            chunks.append((d, d))
    return chunks


def refresh_summaries(fact: FactTable, summaries: SummaryStore) -> None:
    """Rebuild both summaries from the stored sums of all loads and commit them together.

    Of refreshes that run at the same time the one that has seen the table last stays.
    """
    version = time.time_ns()
    daily, monthly = summarize_sums(fact.sums())
    summaries.replace(daily=daily, monthly=monthly, version=version)


def backfill(
    fact: FactTable,
    conformed: DataFrame,
    first: DateLike,
    last: DateLike,
    *,
    summaries: SummaryStore | None = None,
    adjacent_files: bool = False,
    required: DataFrame | None = None,
    after_commit: Callable[[dt.date, dt.date], bool] | None = None,
) -> LoadReport:
    """Load every unloaded window from ``first`` to ``last``; refresh summaries once.

    ``required`` is the raw source (with ``file_month``) whose run-date months
    must exist; a missing month raises before anything is written.  All windows
    are one commit.  With ``after_commit(first, last)`` each month is one, and
    returning ``False`` ends the job there: what is committed stays, and a rerun
    resumes after it.
    """
    first, last = as_date(first), as_date(last)
    if required is not None:
        require_months(required, months_of(first, last))
    seen = fact.state()
    loaded = loaded_run_dates(fact.read_run_dates(first, last, seen), first, last)
    report = LoadReport(skipped=sorted(loaded))
    load, written = fact.write(plan_appends(conformed, first, last, loaded, adjacent_files=adjacent_files))
    for chunk in [(first, last)] if after_commit is None else _month_chunks(first, last):
        todo = [d for d in run_dates(*chunk) if d not in loaded]
        windows = {d.isoformat(): True for d in todo if d.isoformat() in written}
        counted = fact.journal.commit(load, windows, seen, replaces=False)
        for d in todo:
            lost = d.isoformat() in windows and d.isoformat() not in counted
            (report.skipped if lost else report.loaded).append(d)
        if after_commit is not None and after_commit(*chunk) is False:
            return report
    if summaries is not None:
        refresh_summaries(fact, summaries)
    return report


def load_window(
    spark: SparkSession,
    fact: FactTable,
    conformed: DataFrame,
    run_date: DateLike,
    *,
    summaries: SummaryStore | None = None,
    required: DataFrame | None = None,
    staging: str | None = "staging",
) -> LoadReport:
    """The daily run for one run date, end to end.

    Checks the month's file, creates the tables, stages the window (as a table of
    its own in namespace ``staging``), appends the distinct staged rows unless the
    window holds a fact row, rebuilds both summaries and drops the staging table,
    on the load path and on the skip path alike.
    """
    d = as_date(run_date)
    if required is not None:
        require_months(required, months_of(d, d))
    staged = route_rows(conformed, d, d)
    stage_name = None
    if staging:
        stage_name = stage_rows(spark, staged, staging, shared_location=fact.path + "_staging")
        staged = spark.table(stage_name)
    try:
        seen = fact.state()
        skip = d in loaded_run_dates(fact.read_run_dates(d, d, seen), d, d)
        if not skip:
            skip = bool(fact.append(deduplicate(staged), seen))
        if summaries is not None:
            refresh_summaries(fact, summaries)
        return LoadReport(skipped=[d]) if skip else LoadReport(loaded=[d])
    finally:
        if stage_name is not None:
            spark.sql(f"DROP TABLE IF EXISTS {stage_name}")


def stage_rows(spark: SparkSession, rows: DataFrame, namespace: str, *, shared_location: str) -> str:
    """Write rows to a new staging table in ``namespace`` and return its name.

    The namespace is created on demand with its folder on the shared file system, so
    the table is managed there and ``DROP TABLE`` removes its files.  No other load,
    running or stopped, uses the same name.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{shared_location}'")
    name = f"{namespace}.raw_trip_data_{uuid.uuid4().hex}"
    rows.write.format("parquet").saveAsTable(name)
    return name


def repair_window(
    fact: FactTable,
    conformed: DataFrame,
    run_date: DateLike,
    *,
    summaries: SummaryStore | None = None,
    required: DataFrame | None = None,
) -> None:
    """Replace one window's rows with its freshly staged, distinct ones.

    The earlier rows stay until the new ones are complete.  If the source has no row for the
    window, it becomes empty; if the month is missing from ``required``, nothing changes.
    """
    d = as_date(run_date)
    if required is not None:
        require_months(required, months_of(d, d))
    fact.replace_window(d, deduplicate(route_rows(conformed, d, d)))
    if summaries is not None:
        refresh_summaries(fact, summaries)


def merge_late_trips(
    fact: FactTable,
    late: DataFrame,
    earlier: DataFrame,
    first: DateLike,
    last: DateLike,
    *,
    summaries: SummaryStore | None = None,
) -> int:
    """Add the trips in ``late`` that windows already loaded lack; returns how many windows got some.

    ``late`` and ``earlier`` are conformed rows of the deliveries to merge and of those that the
    windows were loaded from.  A row counts as known if it equals one of ``earlier`` or of the fact
    table in all columns, NULL equal to NULL.  Only windows with late rows are read again,
    and merging the same rows again adds nothing.
    """
    first, last = as_date(first), as_date(last)
    staged = deduplicate(route_rows(late, first, last))
    known = route_rows(earlier, first, last).select(*STORED_FACT_COLUMNS)
    # One value per run date in the range.
    open_windows = {row[0] for row in route_rows(late, first, last).select(LOAD_DATE).distinct().collect()}
    merged = set(open_windows)
    while open_windows:
        seen = fact.state()
        chosen = F.col(LOAD_DATE).isin(sorted(open_windows))
        held = known.where(chosen).unionByName(fact.read(seen).where(chosen))
        lost = fact.append(without_known(staged.where(chosen).select(*STORED_FACT_COLUMNS), held), seen)
        # Another load has changed these meanwhile: compare them anew.
        open_windows = {dt.date.fromisoformat(window) for window in lost}
    if summaries is not None and merged:
        refresh_summaries(fact, summaries)
    return len(merged)


def backfill_month_files(
    fact: FactTable, base: str, first: DateLike, last: DateLike, *, summaries: SummaryStore | None = None
) -> LoadReport:
    """``backfill`` from a folder of monthly files, opening only those of months with an unloaded window.

    A missing file or column raises before anything is written.
    """
    first, last = as_date(first), as_date(last)
    loaded = loaded_run_dates(fact.read_run_dates(first, last), first, last)
    months = sorted({d.strftime("%Y-%m") for d in run_dates(first, last) if d not in loaded})
    if not months:
        return LoadReport(skipped=sorted(loaded))
    return backfill(fact, conform_month_files(fact.spark, base, months), first, last, summaries=summaries)


def run_day_from_month_file(
    fact: FactTable, base: str, run_date: DateLike, *, summaries: SummaryStore | None = None
) -> LoadReport:
    """The daily run, reading only the file of the run date's month; it fails first if that is missing."""
    d = as_date(run_date)
    rows = conform_month_files(fact.spark, base, months_of(d, d))
    return load_window(fact.spark, fact, rows, d, summaries=summaries)
