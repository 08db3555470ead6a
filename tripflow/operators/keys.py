"""Surrogate keys for trips, which have no natural one: two trips may agree in every column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.schema import DOUBLE_COLUMNS, FACT_COLUMNS, LOAD_DATE

# Copies of one row are written out in parts of at most this many.
COPIES_PER_PART = 100_000


def row_hash(columns: list[str] = FACT_COLUMNS) -> Column:
    """MD5 of a row's values, equal exactly for rows with equal values.

    Every value goes in with its length, so that characters can't pass from one column to the
    next, and NULL as a dash.  Zero has no sign.
    """

    def written(name: str) -> Column:
        value = F.col(name) + F.lit(0.0) if name in DOUBLE_COLUMNS else F.col(name)
        text = value.cast("string")
        return F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.md5(F.concat(*map(written, columns)))


def key_rows(fact: DataFrame) -> DataFrame:
    """Every fact row with ``row_hash`` and ``copy_no``, which together never repeat.

    Equal rows are counted, not numbered one by one: copies collapse before the shuffle, and
    a very common row is written out by several tasks.  ``-0.0`` comes back as ``0.0``.
    """
    counted = fact.groupBy(*FACT_COLUMNS, LOAD_DATE).agg(F.count(F.lit(1)).alias("copies"))
    counted = counted.withColumn("row_hash", row_hash())
    # Equal rows under several load dates, if any, are numbered through.
    earlier = Window.partitionBy("row_hash").orderBy(LOAD_DATE).rowsBetween(Window.unboundedPreceding, -1)
    counted = counted.withColumn("before", F.coalesce(F.sum("copies").over(earlier), F.lit(0)))
    few = counted.where(F.col("copies") <= COPIES_PER_PART).withColumn("begin", F.lit(0).cast("long"))
    many = counted.where(F.col("copies") > COPIES_PER_PART)
    many = many.withColumn("begin", F.explode(F.expr(f"sequence(0L, copies - 1, {COPIES_PER_PART}L)"))).repartition("row_hash", "begin")
    last = F.least("copies", F.col("begin") + COPIES_PER_PART)
    numbered = few.unionByName(many).withColumn("nth", F.explode(F.sequence(F.col("begin") + 1, last)))
    return numbered.select(*FACT_COLUMNS, LOAD_DATE, "row_hash", (F.col("before") + F.col("nth")).alias("copy_no"))


