"""Relational-database tables through Spark's JDBC source and sink.

The staging, fact and summary tables can live in a database instead of
Parquet.  Rows are written by the executors in insert batches (500 rows by
default), one connection per partition, so the write spreads over the
cluster; ``partitions`` caps the number of concurrent connections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.columns import round_half_away
from tripflow.schema import FACT_COLUMNS, SUMMARY_COLUMNS

INSERT_BATCH = 500


def write_table(
    rows: DataFrame,
    url: str,
    table: str,
    *,
    mode: str = "append",
    truncate: bool = False,
    batch_size: int = INSERT_BATCH,
    partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> None:
    """Write rows to ``table``; ``mode="overwrite", truncate=True`` empties and
    reloads it while keeping its definition."""
    if partitions is not None:
        rows = rows.coalesce(partitions)
    writer = rows.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    if truncate:
        writer = writer.option("truncate", "true")
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode(mode).save()


def read_table(
    spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None
) -> DataFrame:
    """Read a database table; zoneless timestamps stay ``timestamp_ntz``."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.option("preferTimestampNTZ", "true")
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def stage_window(rows: DataFrame, url: str, namespace: str = "staging", **options) -> str:
    """Replace ``{namespace}.raw_trip_data`` with one window's rows, the fare
    declared a whole number.  Returns the table name."""
    table = f"{namespace}.raw_trip_data"
    staged = rows.select(*FACT_COLUMNS).withColumn("fare_amount", round_half_away("fare_amount").cast("int"))
    init = options.pop("properties", {}) or {}
    init.setdefault("sessionInitStatement", f"CREATE SCHEMA IF NOT EXISTS {namespace}")
    write_table(staged, url, table, mode="overwrite", properties=init, **options)
    return table


def append_fact(rows: DataFrame, url: str, table: str = "raw_trip_data", **options) -> None:
    """Append fact rows (20 columns, fact order, no ``load_date``)."""
    write_table(rows.select(*FACT_COLUMNS), url, table, mode="append", **options)


def reload_summary(summary: DataFrame, url: str, table: str, **options) -> None:
    """Truncate and reload a summary table, sorted by date."""
    ordered = summary.select(*SUMMARY_COLUMNS).orderBy("date", F.col("most_payment_type").asc_nulls_last())
    write_table(ordered, url, table, mode="overwrite", truncate=True, **options)
