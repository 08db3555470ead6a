"""The trip fact table: Parquet files partitioned by load and ``load_date``.

Every row sits in the partition of the run date whose window contains its pickup, so a window's
rows are found by partition pruning.  Each load has a folder of its own; the table's journal
says which of them count.  Beside its rows every load keeps their sums per day, file month and
payment type, from which the summaries are rebuilt without reading the trips again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions.columns import run_date_of
from tripflow.operators.rollups import trip_sums
from tripflow.schema import LOAD_DATE, PICKUP, STORED_FACT_COLUMNS, STORED_FACT_SCHEMA
from tripflow.sinks.journal import Journal, State, windows_in


class FactTable:
    """A fact table at ``path``; it exists as soon as a load has written to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.journal = Journal(spark, f"{path}/journal")

    def ensure(self) -> FactTable:
        """Ready for loads: a table without any reads as empty, so nothing is written."""
        return self

    def state(self) -> State:
        """Which loads count now.  Reads of one state always give the same rows."""
        return self.journal.state()

    def read(self, state: State | None = None) -> DataFrame:
        """The table as it stands now (or stood in ``state``), 20 fact columns then ``load_date``."""
        return self._counted("rows", STORED_FACT_SCHEMA, state).select(*STORED_FACT_COLUMNS)

    def read_run_dates(self, first: dt.date, last: dt.date, state: State | None = None) -> DataFrame:
        """Rows of the run dates in a range; other partitions are not opened."""
        return self.read(state).where(F.col(LOAD_DATE).between(F.lit(first), F.lit(last)))

    def sums(self, state: State | None = None) -> DataFrame:
        """Sums of all trips per load date, day, file month and payment type."""
        schema = trip_sums(self.spark.createDataFrame([], STORED_FACT_SCHEMA)).schema
        return self._counted("sums", schema, state)

    def _counted(self, part: str, schema: T.StructType, state: State | None) -> DataFrame:
        state = state or self.state()
        if not any(state.loads.values()):
            return self.spark.createDataFrame([], schema)
        fields = T.StructType([*schema.fields, T.StructField("load", T.StringType())])
        return self.spark.read.schema(fields).parquet(f"{self.path}/{part}").where(state.counts())

    def write(self, rows: DataFrame) -> tuple[str, set[str]]:
        """Write rows, matched to columns by name, as a load that doesn't count yet.

        Returns its id and the windows that have rows.  The ``rebalance`` hint gathers the rows of
        a window; adaptive execution merges small windows and splits a very busy one into
        several tasks.
        """
        load = uuid.uuid4().hex
        window = F.coalesce(run_date_of(PICKUP), F.col(LOAD_DATE))
        laid = rows.select(*STORED_FACT_COLUMNS).withColumn(LOAD_DATE, window).hint("rebalance", LOAD_DATE)
        folder = f"{self.path}/rows/load={load}"
        laid.write.partitionBy(LOAD_DATE).parquet(folder)
        written = self.spark.read.schema(STORED_FACT_SCHEMA).parquet(folder)
        windows = windows_in(written.inputFiles())
        if windows:
            trip_sums(written).coalesce(1).write.parquet(f"{self.path}/sums/load={load}")
        return load, windows

    def append(self, rows: DataFrame, seen: State | None = None) -> set[str]:
        """Append rows; returns the windows in which another load came first, so that they don't count.

        ``seen`` is the state from which the rows were chosen.
        """
        seen = seen or self.state()
        load, windows = self.write(rows)
        return windows - self.journal.commit(load, dict.fromkeys(windows, True), seen, replaces=False)

    def replace_window(self, run_date: dt.date, rows: DataFrame) -> None:
        """Let ``rows`` take the place of all rows of ``run_date``, also if there are none."""
        load, windows = self.write(rows)
        window = run_date.isoformat()
        while not self.journal.commit(load, {window: window in windows}, self.state(), replaces=True):
            pass

    def seed(self, rows: DataFrame) -> FactTable:
        """Start the table from existing fact rows (for example, an earlier system's table)."""
        self.append(rows)
        return self
