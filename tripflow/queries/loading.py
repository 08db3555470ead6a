"""Guarded loads, backfills and their accounting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.errors import LoadError
from tripflow.functions.columns import month_key, run_date_of
from tripflow.operators.dedup import deduplicate
from tripflow.operators.deliveries import late_rows
from tripflow.operators.windows import filter_window, route_rows, window_bounds
from tripflow.plans.guard import count_loaded as count_loaded_windows
from tripflow.plans.guard import loaded_run_dates, run_date_calendar, window_row_counts
from tripflow.plans.load import backfill, load_window, plan_appends, repair_window, stage_rows
from tripflow.queries import sql_parts as sql
from tripflow.queries.tables import (
    FIRST_RUN,
    LAST_RUN,
    conformed,
    existing_fact,
    fresh_tables,
    month_index,
    source_tables,
)
from tripflow.schema import FACT_COLUMNS, LOAD_DATE, PICKUP
from tripflow.session import new_work_dir


def count_loaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Existing fact rows per 2021 window, and whether the guard sees it loaded."""
    return count_loaded_windows(spark, existing_fact(spark, tables_dir), FIRST_RUN, LAST_RUN)


def unloaded_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2021 run dates a backfill would load, with the distinct rows each appends."""
    fact = existing_fact(spark, tables_dir)
    loaded = loaded_run_dates(fact, FIRST_RUN, LAST_RUN)
    appends = plan_appends(conformed(spark, tables_dir), FIRST_RUN, LAST_RUN, loaded)
    per_window = appends.groupBy(F.col(LOAD_DATE).alias("run_date")).agg(F.count(F.lit(1)).alias("staged_rows"))
    calendar = run_date_calendar(spark, FIRST_RUN, LAST_RUN)
    if loaded:
        calendar = calendar.where(~F.col("run_date").isin(sorted(loaded)))
    return calendar.join(per_window, "run_date", "left").select(
        "run_date", F.coalesce("staged_rows", F.lit(0)).cast("bigint").alias("staged_rows")
    )


def quarantine_rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source rows the year backfill does not load, by file month and first reason.

    The rejected rows are written to a quarantine table (one row per distinct
    rejected row and reason, with its number of copies) and the report is
    read back from it.
    """
    fact = existing_fact(spark, tables_dir)
    loaded = loaded_run_dates(fact, FIRST_RUN, LAST_RUN)
    rows = conformed(spark, tables_dir)
    d = run_date_of(PICKUP)
    reason = (
        F.when(F.col(PICKUP).isNull(), "null_pickup")
        .when(~d.between(F.lit(FIRST_RUN), F.lit(LAST_RUN)), "no_run_date")
        .when(F.col("trip_period") != month_key(d), "other_month")
    )
    if loaded:
        reason = reason.when(d.isin(sorted(loaded)), "window_loaded")
    copies = rows.withColumn("reason", reason).groupBy(*FACT_COLUMNS, "reason").agg(
        F.count(F.lit(1)).alias("copies")
    )
    # A staged row appended once; its further copies are duplicates.
    rejected = copies.select(
        *FACT_COLUMNS,
        F.coalesce("reason", F.lit("duplicate")).alias("reason"),
        F.when(F.col("reason").isNull(), F.col("copies") - 1).otherwise(F.col("copies")).alias("copies"),
    ).where(F.col("copies") > 0)
    path = new_work_dir(spark, "quarantine") + "/rejected_trips"
    rejected.write.mode("overwrite").partitionBy("reason").parquet(path)
    return (
        spark.read.parquet(path)
        .groupBy(F.col("trip_period").alias("file_month"), "reason")
        .agg(F.sum("copies").cast("bigint").alias("n"))
    )


def late_rows_ignored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery, rows an incremental load skips because their window was
    loaded before the delivery arrived."""
    loaded = loaded_run_dates(existing_fact(spark, tables_dir), FIRST_RUN, LAST_RUN)
    rows = conformed(spark, tables_dir, keep=("delivered_at",))
    return late_rows(rows, FIRST_RUN, LAST_RUN, loaded)


def window_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 2021 run date: rows the source offered, fact rows after the year
    backfill, and whether the window was preloaded, appended or empty.

    The source is read once.  Rows of preloaded windows are only counted, so
    their values don't take part in the search for repeated rows.
    """
    fact = existing_fact(spark, tables_dir)
    preloaded = F.col(LOAD_DATE).isin(sorted(loaded_run_dates(fact, FIRST_RUN, LAST_RUN)))
    values = [F.when(~preloaded, F.col(name)).alias(name) for name in FACT_COLUMNS]
    distinct = (
        route_rows(conformed(spark, tables_dir), FIRST_RUN, LAST_RUN)
        .select(LOAD_DATE, *values)
        .groupBy(LOAD_DATE, *FACT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    offered = distinct.groupBy(F.col(LOAD_DATE).alias("run_date")).agg(
        F.sum("copies").alias("source_rows"), F.count(F.lit(1)).alias("appended")
    )
    held = window_row_counts(fact, FIRST_RUN, LAST_RUN).withColumnRenamed("n", "held")
    status = F.when(F.col("held") > 0, "preloaded").when(F.col("appended") > 0, "appended").otherwise("empty")
    return (
        run_date_calendar(spark, FIRST_RUN, LAST_RUN)
        .join(offered, "run_date", "left")
        .join(held, "run_date", "left")
        .select(
            "run_date",
            F.coalesce("source_rows", F.lit(0)).alias("source_rows"),
            F.coalesce("held", "appended", F.lit(0)).alias("fact_rows"),
            status.alias("status"),
        )
    )


def _window_rows(fact: DataFrame, run_date: dt.date | str) -> DataFrame:
    start, end = window_bounds(run_date)
    return filter_window(fact, start, end)


def load_one_window(spark: SparkSession, tables_dir: str, run_date: str = "2021-03-31") -> DataFrame:
    """The daily run for one date on a copy of the fact table; the window's rows after it."""
    sources = source_tables(spark, tables_dir)
    fact, summaries = fresh_tables(spark, "load_window", tables_dir)
    load_window(spark, fact, conformed(spark, tables_dir), run_date, summaries=summaries, required=month_index(sources))
    return _window_rows(fact.read(), run_date)


def load_window_skip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily run for a date already loaded: it appends nothing."""
    return load_one_window(spark, tables_dir, "2021-01-15")


def extract_window(spark: SparkSession, tables_dir: str, run_date: str = "2021-03-31") -> DataFrame:
    """One run's staged rows: its window, from its own month's file, repeats kept.

    The rows are written to the staging table (replacing earlier content),
    read back, and the staging table is dropped afterwards.
    """
    root = new_work_dir(spark, "extract_window")
    staged_rows = route_rows(conformed(spark, tables_dir), run_date, run_date)
    name = stage_rows(spark, staged_rows, "staging", shared_location=f"{root}/staging")
    try:
        # Read the staged rows into a new checkpointed frame so dropping the table is safe.
        staged = spark.table(name).select(*FACT_COLUMNS).checkpoint(eager=True)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    return staged


def _backfilled(spark: SparkSession, tables_dir: str, label: str, **options) -> DataFrame:
    sources = source_tables(spark, tables_dir)
    round_fares = options.pop("round_fares", True)
    fact, summaries = fresh_tables(spark, label, tables_dir)
    backfill(
        fact,
        conformed(spark, tables_dir, round_fares=round_fares),
        options.pop("first", FIRST_RUN),
        options.pop("last", LAST_RUN),
        summaries=summaries,
        required=month_index(sources),
        **options,
    )
    return fact.read()


def backfill_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every unloaded 2021 window in one job; the whole fact table after it."""
    return _backfilled(spark, tables_dir, "backfill_year")


def backfill_exact_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The year backfill with fares kept to the cent."""
    return _backfilled(spark, tables_dir, "backfill_exact_fares", round_fares=False)


def backfill_adjacent_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The year backfill where month-end windows also read the next month's file."""
    return _backfilled(spark, tables_dir, "backfill_adjacent_files", adjacent_files=True)


def backfill_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill 2021-02-26 to 2021-03-03; the fact rows of those run dates after it."""
    first, last = dt.date(2021, 2, 26), dt.date(2021, 3, 3)
    fact = _backfilled(spark, tables_dir, "backfill_range", first=first, last=last)
    return fact.where(F.col(LOAD_DATE).between(F.lit(first), F.lit(last)))


def backfill_twice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The year backfill run twice on one fact table; the second appends nothing."""
    sources = source_tables(spark, tables_dir)
    fact, summaries = fresh_tables(spark, "backfill_twice", tables_dir)
    rows = conformed(spark, tables_dir)
    for _ in range(2):
        backfill(fact, rows, FIRST_RUN, LAST_RUN, summaries=summaries, required=month_index(sources))
    return fact.read()


def backfill_resume(spark: SparkSession, tables_dir: str, stop_after: str = "2021-06-30") -> DataFrame:
    """The year backfill stopped after the windows up to ``stop_after`` were
    committed, then started again; the fact table after the second job."""
    sources = source_tables(spark, tables_dir)
    fact, summaries = fresh_tables(spark, "backfill_resume", tables_dir)
    rows = conformed(spark, tables_dir)
    stop = dt.date.fromisoformat(stop_after)
    backfill(
        fact, rows, FIRST_RUN, LAST_RUN, summaries=summaries, required=month_index(sources),
        after_commit=lambda _first, chunk_last: chunk_last < stop,
    )
    backfill(fact, rows, FIRST_RUN, LAST_RUN, summaries=summaries, required=month_index(sources))
    return fact.read()


def load_missing_month(spark: SparkSession, tables_dir: str, run_date: str = "2022-01-05") -> DataFrame:
    """A run whose month file is absent fails and changes nothing; the fact table after it."""
    sources = source_tables(spark, tables_dir)
    fact, summaries = fresh_tables(spark, "load_missing_month", tables_dir)
    try:
        load_window(spark, fact, conformed(spark, tables_dir), run_date, summaries=summaries, required=month_index(sources))
    except LoadError:
        pass
    else:
        raise AssertionError(f"the run for {run_date} should have failed")
    return fact.read()


def repair_one_window(spark: SparkSession, tables_dir: str, run_date: str = "2021-02-20") -> DataFrame:
    """Replace a partly loaded window's partition with freshly staged rows."""
    fact, summaries = fresh_tables(spark, "repair_window", tables_dir)
    months = month_index(source_tables(spark, tables_dir))
    repair_window(fact, conformed(spark, tables_dir), run_date, summaries=summaries, required=months)
    return fact.read()


def append_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create a fact table and append the distinct staged rows of 2021-03-01
    to 2021-03-03, without a guard; the table read back."""
    fact, _ = fresh_tables(spark, "append_fact")
    first, last = dt.date(2021, 3, 1), dt.date(2021, 3, 3)
    fact.append(deduplicate(route_rows(conformed(spark, tables_dir), first, last)))
    return fact.read()


def replay_runs_in_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of each 2021 daily run replayed in order on the fact table left
    by the previous one.

    A run appends only rows of its own window, so it changes no other run's
    guard: each outcome depends only on the starting table, and the fact row
    count after each run is a running total over the run dates (365 rows,
    ordered in one small window).
    """
    fact = existing_fact(spark, tables_dir)
    loaded = loaded_run_dates(fact, FIRST_RUN, LAST_RUN)
    appends = plan_appends(conformed(spark, tables_dir), FIRST_RUN, LAST_RUN, loaded)
    per_window = appends.groupBy(F.col(LOAD_DATE).alias("run_date")).agg(F.count(F.lit(1)).alias("_n"))
    start_rows = fact.count()
    skipped = F.col("run_date").isin(sorted(loaded)) if loaded else F.lit(False)
    runs = (
        run_date_calendar(spark, FIRST_RUN, LAST_RUN)
        .join(per_window, "run_date", "left")
        .select(
            "run_date",
            F.when(skipped, "skipped").otherwise("loaded").alias("action"),
            F.when(skipped, 0).otherwise(F.coalesce("_n", F.lit(0))).cast("bigint").alias("rows_appended"),
        )
    )
    running = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return runs.withColumn("fact_rows", (F.lit(start_rows) + F.sum("rows_appended").over(running)).cast("bigint"))


# DuckDB statements of what each query returns, over views of the same tables.
_F = sql.FACT_COLUMNS_SQL
_STAGED = "WITH " + sql.conformed_cte() + ",\n" + sql.staged_cte() + ",\n" + sql.PRELOADED_CTE + "\n"

COUNT_LOADED_SQL = f"""
WITH {sql.CALENDAR_CTE},
counts AS (SELECT {sql.RUN_DATE} AS run_date, count(*) AS n FROM loaded_trips GROUP BY 1)
SELECT c.run_date, CAST(coalesce(n, 0) AS BIGINT) AS n, coalesce(n, 0) > 0 AS loaded
FROM calendar c LEFT JOIN counts USING (run_date)
"""

UNLOADED_WINDOWS_SQL = (
    _STAGED
    + f""", {sql.CALENDAR_CTE},
distinct_staged AS (SELECT DISTINCT {_F}, load_date FROM staged)
SELECT c.run_date, CAST(count(d.load_date) AS BIGINT) AS staged_rows
FROM calendar c LEFT JOIN distinct_staged d ON d.load_date = c.run_date
WHERE c.run_date NOT IN (SELECT run_date FROM preloaded WHERE run_date IS NOT NULL)
GROUP BY c.run_date
"""
)

QUARANTINE_REJECTED_ROWS_SQL = (
    "WITH "
    + sql.conformed_cte()
    + ",\n"
    + sql.PRELOADED_CTE
    + f""",
reasons AS (
  SELECT {_F},
    CASE
      WHEN tpep_pickup_datetime IS NULL THEN 'null_pickup'
      WHEN {sql.RUN_DATE} NOT BETWEEN {sql.FIRST_RUN_SQL} AND {sql.LAST_RUN_SQL} THEN 'no_run_date'
      WHEN trip_period <> strftime({sql.RUN_DATE}, '%Y-%m') THEN 'other_month'
      WHEN {sql.RUN_DATE} IN (SELECT run_date FROM preloaded WHERE run_date IS NOT NULL) THEN 'window_loaded'
    END AS reason
  FROM conformed
),
grouped AS (SELECT {_F}, reason, count(*) AS copies FROM reasons GROUP BY ALL)
SELECT trip_period AS file_month, coalesce(reason, 'duplicate') AS reason,
       CAST(sum(CASE WHEN reason IS NULL THEN copies - 1 ELSE copies END) AS BIGINT) AS n
FROM grouped GROUP BY 1, 2 HAVING n > 0
"""
)

LATE_ROWS_IGNORED_SQL = (
    _STAGED
    + f""", arrival AS (SELECT load_date, min(delivered_at) AS first_arrival FROM staged GROUP BY 1)
SELECT trip_period AS file_month, s.delivered_at, count(*) AS n
FROM staged s JOIN arrival a USING (load_date)
WHERE s.load_date IN (SELECT run_date FROM preloaded WHERE run_date IS NOT NULL) OR a.first_arrival < s.delivered_at
GROUP BY 1, 2
"""
)

BACKFILL_YEAR_SQL = sql.backfilled_prefix() + f"SELECT {_F}, load_date FROM fact"
BACKFILL_EXACT_FARES_SQL = sql.backfilled_prefix(round_fares=False) + f"SELECT {_F}, load_date FROM fact"
BACKFILL_ADJACENT_FILES_SQL = sql.backfilled_prefix(adjacent_files=True) + f"SELECT {_F}, load_date FROM fact"

WINDOW_COVERAGE_SQL = (
    sql.backfilled_prefix()
    + f""", {sql.CALENDAR_CTE},
offered AS (SELECT load_date AS run_date, count(*) AS source_rows FROM staged GROUP BY 1),
after AS (SELECT {sql.RUN_DATE} AS run_date, count(*) AS fact_rows FROM fact GROUP BY 1)
SELECT c.run_date, CAST(coalesce(source_rows, 0) AS BIGINT) AS source_rows,
       CAST(coalesce(fact_rows, 0) AS BIGINT) AS fact_rows,
       CASE WHEN c.run_date IN (SELECT run_date FROM preloaded WHERE run_date IS NOT NULL) THEN 'preloaded'
            WHEN coalesce(fact_rows, 0) > 0 THEN 'appended' ELSE 'empty' END AS status
FROM calendar c LEFT JOIN offered USING (run_date) LEFT JOIN after USING (run_date)
"""
)


def _one_window_sql(run_date: str) -> str:
    """Fact rows in one run's window after its guarded load."""
    window = sql.window_predicate(run_date)
    return (
        "WITH "
        + sql.conformed_cte()
        + ",\n"
        + sql.staged_cte(first=f"DATE '{run_date}'", last=f"DATE '{run_date}'")
        + f"""
SELECT {_F}, load_date FROM loaded_trips WHERE {window}
UNION ALL
SELECT DISTINCT {_F}, load_date FROM staged
WHERE NOT EXISTS (SELECT 1 FROM loaded_trips WHERE {window})
"""
    )


LOAD_WINDOW_SQL = _one_window_sql("2021-03-31")
LOAD_WINDOW_SKIP_SQL = _one_window_sql("2021-01-15")

EXTRACT_WINDOW_SQL = (
    "WITH "
    + sql.conformed_cte()
    + ",\n"
    + sql.staged_cte(first="DATE '2021-03-31'", last="DATE '2021-03-31'")
    + f"\nSELECT {_F} FROM staged"
)

LOAD_MISSING_MONTH_SQL = f"SELECT {_F}, load_date FROM loaded_trips"

REPAIR_WINDOW_SQL = (
    "WITH "
    + sql.conformed_cte()
    + ",\n"
    + sql.staged_cte(first="DATE '2021-02-20'", last="DATE '2021-02-20'")
    + f"""
SELECT {_F}, load_date FROM loaded_trips WHERE load_date <> DATE '2021-02-20'
UNION ALL
SELECT DISTINCT {_F}, load_date FROM staged
"""
)

APPEND_FACT_SQL = (
    "WITH "
    + sql.conformed_cte()
    + ",\n"
    + sql.staged_cte(first="DATE '2021-03-01'", last="DATE '2021-03-03'")
    + f"\nSELECT DISTINCT {_F}, load_date FROM staged"
)

BACKFILL_RANGE_SQL = (
    "WITH "
    + sql.conformed_cte()
    + ",\n"
    + sql.staged_cte(first="DATE '2021-02-26'", last="DATE '2021-03-03'")
    + ",\n"
    + sql.PRELOADED_CTE
    + ",\n"
    + sql.APPENDED_CTE
    + f"""
SELECT {_F}, load_date FROM loaded_trips WHERE load_date BETWEEN DATE '2021-02-26' AND DATE '2021-03-03'
UNION ALL
SELECT {_F}, load_date FROM appended
"""
)

REPLAY_RUNS_IN_ORDER_SQL = (
    _STAGED
    + f""", {sql.CALENDAR_CTE},
appended AS (
  SELECT load_date AS run_date, count(*) AS n FROM (SELECT DISTINCT {_F}, load_date FROM staged) GROUP BY 1
),
runs AS (
  SELECT c.run_date,
         CASE WHEN p.run_date IS NOT NULL THEN 'skipped' ELSE 'loaded' END AS action,
         CAST(CASE WHEN p.run_date IS NOT NULL THEN 0 ELSE coalesce(a.n, 0) END AS BIGINT) AS rows_appended
  FROM calendar c LEFT JOIN preloaded p ON p.run_date = c.run_date LEFT JOIN appended a ON a.run_date = c.run_date
)
SELECT run_date, action, rows_appended,
       CAST((SELECT count(*) FROM loaded_trips) + sum(rows_appended) OVER (ORDER BY run_date) AS BIGINT) AS fact_rows
FROM runs
"""
)
