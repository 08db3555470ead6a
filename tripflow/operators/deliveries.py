"""Delivery-aware routing: which rows a load takes, and which it ignores,
when a month's file arrives more than once.

A delivery is all rows with one ``(file_month, delivered_at)``.  Loads are
guarded per window, so once a window holds rows, later deliveries add nothing
to it: their rows for that window are "late" and ignored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.operators.dedup import deduplicate
from tripflow.operators.windows import DateLike, route_rows
from tripflow.schema import DELIVERED_AT, LOAD_DATE

GUARD_KEY_WINDOW = (LOAD_DATE,)
GUARD_KEY_WINDOW_AND_FILE = (LOAD_DATE, "trip_period")


def first_delivery_rows(
    conformed: DataFrame,
    first: DateLike,
    last: DateLike,
    loaded: DataFrame | None,
    *,
    adjacent_files: bool = False,
) -> DataFrame:
    """Rows deliveries would append when applied one by one in ``delivered_at`` order.

    For every guard key (the window, or with ``adjacent_files`` the window and
    file month) not already in ``loaded``, only the earliest delivery holding
    rows for it appends, its rows made distinct.  ``conformed`` must carry
    ``delivered_at``; ``loaded`` holds the keys already in the fact table and
    is small (one row per key in the range), so it is broadcast.
    """
    key = list(GUARD_KEY_WINDOW_AND_FILE if adjacent_files else GUARD_KEY_WINDOW)
    staged = route_rows(conformed, first, last, adjacent_files=adjacent_files)
    if loaded is not None:
        staged = staged.join(F.broadcast(loaded.select(*key).distinct()), key, "left_anti")
    earliest = F.min(DELIVERED_AT).over(Window.partitionBy(*key))
    # The window above runs over per-(key, delivery) counts, not over rows.
    deliveries = staged.groupBy(*key, DELIVERED_AT).count()
    winners = deliveries.withColumn("_first", earliest).where(F.col(DELIVERED_AT) == F.col("_first"))
    chosen = staged.join(F.broadcast(winners.select(*key, DELIVERED_AT)), [*key, DELIVERED_AT], "left_semi")
    return deduplicate(chosen)


def late_rows(
    conformed: DataFrame, first: DateLike, last: DateLike, loaded: set[dt.date]
) -> DataFrame:
    """Per delivery, the stageable rows whose window was loaded before it arrived.

    A window is loaded before a delivery when the starting fact table holds
    it, or when an earlier delivery had rows for it.  Repeated rows count
    each time.  Rows are counted once per window and delivery; all else works on these counts.
    """
    key = [F.col("trip_period").alias("file_month"), DELIVERED_AT]
    counts = route_rows(conformed, first, last).groupBy(LOAD_DATE, *key).agg(F.count(F.lit(1)).alias("n"))
    arrival = F.min(DELIVERED_AT).over(Window.partitionBy(LOAD_DATE))
    late = F.col(LOAD_DATE).isin(sorted(loaded)) | (F.col(DELIVERED_AT) > F.col("_first_arrival"))
    return (
        counts.withColumn("_first_arrival", arrival)
        .where(late)
        .groupBy("file_month", DELIVERED_AT)
        .agg(F.sum("n").alias("n"))
    )
