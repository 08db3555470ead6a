"""Monthly trip sources.

Two physical layouts are supported:

* month-addressed files, ``{base}/data/{yyyy-MM}/yellow_tripdata_{yyyy-MM}.parquet``,
  one per month, where the month comes from the path; and
* trip tables that already carry ``file_month`` (and ``delivered_at``) per row,
  as a landing zone that collects every delivery of every month.

Either way a source is a lazy ``DataFrame`` with the source column names; the
operators in ``tripflow.operators.conform`` turn it into fact rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.errors import MissingMonthError
from tripflow.schema import FILE_MONTH

MONTH_FILE_PATTERN = "{base}/data/{month}/yellow_tripdata_{month}.parquet"


def read_trip_table(spark: SparkSession, path: str) -> DataFrame:
    """A trip table in the source layout, one row per delivered trip record."""
    return spark.read.parquet(path)


def read_month_files(
    spark: SparkSession, base: str, months: list[str], pattern: str = MONTH_FILE_PATTERN
) -> dict[str, DataFrame]:
    """Read each month's file alone and tag its rows with ``file_month``.

    Files of different months may store a column under different types, which
    a single multi-path read cannot merge, so each month is returned on its
    own for conforming before any union.  ``MissingMonthError`` names every missing file.
    """
    out, missing = {}, []
    for month in months:
        path = pattern.format(base=base, month=month)
        try:
            out[month] = spark.read.parquet(path).withColumn(FILE_MONTH, F.lit(month))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            missing.append(month)
    if missing:
        raise MissingMonthError(missing)
    return out


def require_months(source: DataFrame, months: list[str], column: str = FILE_MONTH) -> None:
    """Fail with ``MissingMonthError`` unless every month has at least one row.

    One job over the ``file_month`` column alone; the ``IN`` predicate reaches
    the Parquet scan and at most ``len(months)`` values come back.
    """
    present = {
        r[0]
        for r in source.select(column).where(F.col(column).isin(list(months))).distinct().collect()
    }
    missing = [m for m in months if m not in present]
    if missing:
        raise MissingMonthError(missing)
