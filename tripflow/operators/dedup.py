"""Whole-row comparison of staged rows: distinct ones, and those that other rows lack."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.schema import FACT_COLUMNS, LOAD_DATE


def deduplicate(staged: DataFrame) -> DataFrame:
    """Distinct rows over the fact columns (and ``load_date`` when present).

    NULLs compare equal.  ``distinct`` aggregates on the map side before its
    shuffle, so a group of identical copies, however large, collapses inside
    each task and crosses the network once per task, not once per copy.
    ``load_date`` is a function of the pickup, so including it changes no
    result.
    """
    cols = FACT_COLUMNS + ([LOAD_DATE] if LOAD_DATE in staged.columns else [])
    return staged.select(*cols).distinct()


def without_known(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Distinct ``rows`` that equal no row of ``known`` in all columns, NULL equal to NULL.

    Both are grouped together by value, so that nothing is sorted and copies on either side
    collapse before the shuffle.
    """
    both = rows.withColumn("_known", F.lit(False)).unionByName(known.select(*rows.columns).withColumn("_known", F.lit(True)))
    return both.groupBy(*rows.columns).agg(F.max("_known").alias("_known")).where("not _known").select(*rows.columns)
