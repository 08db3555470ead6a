"""Loads beyond the load-once rule: late trips, and several jobs at once."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.dedup import deduplicate
from tripflow.operators.windows import route_rows
from tripflow.plans.load import backfill, load_window, merge_late_trips, refresh_summaries, repair_window
from tripflow.queries import sql_parts as sql
from tripflow.queries.loading import BACKFILL_YEAR_SQL, REPAIR_WINDOW_SQL
from tripflow.queries.tables import FIRST_RUN, LAST_RUN, conformed, fresh_tables
from tripflow.schema import DELIVERED_AT


def merge_late(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The year loaded from each month's first delivery, then the trips that only later ones have.

    The load-once rule alone would leave these out for good.
    """
    rows = conformed(spark, tables_dir, keep=(DELIVERED_AT,))
    # One row per file month.
    firsts = F.broadcast(rows.groupBy("trip_period").agg(F.min(DELIVERED_AT).alias("first_at")))
    timed = rows.join(firsts, "trip_period")
    earlier = timed.where(F.col(DELIVERED_AT) == F.col("first_at"))
    late = timed.where(F.col(DELIVERED_AT) > F.col("first_at"))
    fact, summaries = fresh_tables(spark, "merge_late_trips", tables_dir)
    backfill(fact, earlier, FIRST_RUN, LAST_RUN)
    merge_late_trips(fact, late, earlier, FIRST_RUN, LAST_RUN, summaries=summaries)
    return fact.read()


def parallel_catch_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The year caught up by two overlapping backfills, a daily run and a repair at once.

    The repair is stopped after it has written its rows, and started again.
    """
    rows = conformed(spark, tables_dir)
    fact, summaries = fresh_tables(spark, "parallel_catch_up", tables_dir)
    repaired = "2021-02-20"

    def stopped_and_repeated_repair() -> None:
        fact.write(deduplicate(route_rows(rows, repaired, repaired)))
        repair_window(fact, rows, repaired, summaries=summaries)

    jobs = [
        lambda: backfill(fact, rows, FIRST_RUN, dt.date(2021, 8, 31), summaries=summaries),
        lambda: backfill(fact, rows, dt.date(2021, 7, 1), LAST_RUN, summaries=summaries),
        lambda: load_window(spark, fact, rows, "2021-08-15", summaries=summaries),
        stopped_and_repeated_repair,
    ]
    with ThreadPoolExecutor(len(jobs)) as pool:
        for job in [pool.submit(job) for job in jobs]:
            job.result()
    refresh_summaries(fact, summaries)
    return fact.read()


# DuckDB statements of what each query returns, over views of the same tables.
_F = sql.FACT_COLUMNS_SQL
MERGE_LATE_SQL = (
    "WITH "
    + sql.conformed_cte()
    + ",\n"
    + sql.staged_cte()
    + ",\n"
    + sql.PRELOADED_CTE
    + f""",
firsts AS (SELECT trip_period, min(delivered_at) AS first_at FROM conformed GROUP BY 1),
timed AS (SELECT s.*, s.delivered_at > f.first_at AS late FROM staged s JOIN firsts f ON s.trip_period = f.trip_period),
held AS (
  SELECT {_F}, load_date FROM loaded_trips
  UNION ALL
  SELECT DISTINCT {_F}, load_date FROM timed
  WHERE NOT late AND load_date NOT IN (SELECT run_date FROM preloaded WHERE run_date IS NOT NULL)
),
added AS (
  SELECT {_F}, load_date FROM timed WHERE late
  EXCEPT SELECT {_F}, load_date FROM timed WHERE NOT late
  EXCEPT SELECT {_F}, load_date FROM held
)
SELECT {_F}, load_date FROM held UNION ALL SELECT {_F}, load_date FROM added
"""
)
PARALLEL_CATCH_UP_SQL = f"""
SELECT * FROM ({BACKFILL_YEAR_SQL}) WHERE load_date <> DATE '2021-02-20'
UNION ALL
SELECT * FROM ({REPAIR_WINDOW_SQL}) WHERE load_date = DATE '2021-02-20'
"""
