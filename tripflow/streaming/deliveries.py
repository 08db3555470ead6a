"""Structured Streaming over deliveries of monthly trip files.

A delivery is a folder (or file) of one month's trips in one layout, first published or
published anew.  Once it is complete, its sender adds a small JSON record to the arrivals
folder.  The stream reads these records, so a delivery is always taken whole, however many
files it has and however old they are.  The query's checkpoint notes which records are done.

Every batch applies the guarded load: a delivery adds rows to the windows that the fact
table lacks, and its other rows are ignored.  What a stopped batch has written doesn't count, and
the batch is repeated; one repeated after its end finds its windows loaded.
"""

from __future__ import annotations

import datetime as dt
import re
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.errors import LoadError
from tripflow.functions.columns import run_date_of
from tripflow.operators.conform import conform_trips
from tripflow.operators.dedup import deduplicate
from tripflow.operators.windows import DateLike, as_date, route_rows
from tripflow.plans.load import refresh_summaries
from tripflow.schema import DELIVERED_AT, FILE_MONTH, LOAD_DATE, PICKUP
from tripflow.session import few_rows
from tripflow.sinks.fact import FactTable
from tripflow.sinks.summary import SummaryStore

ARRIVAL_SCHEMA = "path string, layout string, file_month string, delivered_at timestamp_ntz"
# The file source skips files older than a week unless told otherwise.
ANY_AGE = "36500d"


def announce(spark: SparkSession, arrivals: str, deliveries: list[tuple[str, str, str, dt.datetime]]) -> None:
    """Add one arrivals file: path, layout, file month and delivery time of complete deliveries."""
    few_rows(spark, deliveries, ARRIVAL_SCHEMA).write.mode("append").json(arrivals)


def month_of_path(path: str) -> str:
    """The month in a path like ``.../data/2021-03/...``."""
    found = re.search(r"/data/(\d{4}-\d{2})(/|$)", path)
    if not found:
        raise LoadError(f"no month in the path {path}")
    return found[1]


def read_delivery(spark: SparkSession, delivery: Row, *, round_fares: bool = True) -> DataFrame:
    """Conformed rows of one delivery, whole.

    Where the files don't hold month and delivery time, these come from the arrival record, and a
    month that it leaves out from the folder: ``.../data/2021-03/...``.
    """
    raw = spark.read.parquet(delivery.path)
    given = {FILE_MONTH: delivery[FILE_MONTH] or month_of_path(delivery.path), DELIVERED_AT: delivery[DELIVERED_AT]}
    for column, value in given.items():
        if column not in raw.columns:
            raw = raw.withColumn(column, F.lit(value))
    return conform_trips(raw, round_fares=round_fares, source=delivery.layout)


def apply_delivery(
    rows: DataFrame,
    fact: FactTable,
    first: dt.date,
    last: dt.date,
    *,
    adjacent_files: bool = False,
    summaries: SummaryStore | None = None,
) -> None:
    """Append what rows delivered together add to the fact table; update touched summaries.

    A window is open if the fact table holds no row of it, or with ``adjacent_files`` none
    from the same file month.  Only a few keys per day come to the driver.
    """
    spark = rows.sparkSession
    staged = route_rows(rows, first, last, adjacent_files=adjacent_files)
    offered = staged.select(LOAD_DATE, "trip_period").distinct().collect()
    seen = fact.state()
    key = [LOAD_DATE, "trip_period"] if adjacent_files else [LOAD_DATE]
    dates = sorted({row[LOAD_DATE] for row in offered})
    if dates:
        held = fact.read_run_dates(dates[0], dates[-1], seen).select(run_date_of(PICKUP).alias(LOAD_DATE), "trip_period")
        loaded = {tuple(row) for row in held.select(*key).distinct().collect()}
        offered = [row for row in offered if tuple(row[column] for column in key) not in loaded]
    if not offered:
        return
    open_keys = sorted({(row[LOAD_DATE], row["trip_period"]) for row in offered})
    wanted = F.broadcast(few_rows(spark, open_keys, f"{LOAD_DATE} date, trip_period string"))
    fact.append(deduplicate(staged.join(wanted, [LOAD_DATE, "trip_period"], "left_semi")), seen)
    if summaries is not None:
        refresh_summaries(fact, summaries)


def load_new_deliveries(
    spark: SparkSession,
    arrivals: str,
    fact: FactTable,
    checkpoint: str,
    first: DateLike,
    last: DateLike,
    *,
    summaries: SummaryStore | None = None,
    adjacent_files: bool = False,
) -> None:
    """Load every delivery announced since the last run, in order of delivery, then stop.

    Deliveries with the same time are applied together.  Calling again with the same
    ``checkpoint`` resumes after the last finished batch.
    """
    first, last = as_date(first), as_date(last)
    if summaries is not None:
        # The last run may have stopped between its rows and the summaries.
        refresh_summaries(fact, summaries)

    def apply(batch: DataFrame, _batch_id: int) -> None:
        # One small record per delivery.
        records = sorted(batch.collect(), key=lambda record: record.delivered_at)
        for _, together in groupby(records, key=lambda record: record.delivered_at):
            rows = reduce(DataFrame.unionByName, (read_delivery(spark, record) for record in together))
            apply_delivery(rows, fact, first, last, adjacent_files=adjacent_files, summaries=summaries)

    records = spark.readStream.schema(ARRIVAL_SCHEMA).option("maxFilesPerTrigger", 1).option("maxFileAge", ANY_AGE)
    query = (
        records.json(arrivals)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_window_counts(
    spark: SparkSession,
    landing: dict[str, str],
    output: str,
    checkpoint: str,
    schemas: dict[str, T.StructType] | None = None,
) -> None:
    """Keep trip counts per 23:00-to-23:00 window current as files land.

    A streaming aggregation over ``F.window`` with a 23-hour start offset; no
    rows are dropped as late, so there is no watermark and the state holds one
    count per window (a few hundred per year).  Each trigger rewrites the
    complete, small result table at ``output``: the counts are gathered after the
    aggregation, which keeps its tasks.
    """
    frames = []
    for name, folder in landing.items():
        schema = (schemas or {}).get(name) or spark.read.parquet(folder).schema
        files = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE).option("recursiveFileLookup", True)
        raw = files.parquet(folder)
        frames.append(raw.select(F.col(PICKUP)))
    pickups = reduce(DataFrame.unionByName, frames).where(F.col(PICKUP).isNotNull())
    counts = pickups.groupBy(F.window(PICKUP, "1 day", startTime="23 hours").alias("w")).agg(
        F.count(F.lit(1)).alias("n")
    )

    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n"
        ).repartition(1).write.mode("overwrite").parquet(output)

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
