"""The daily and monthly summaries, kept as versions that only ever get added.

A refresh writes new rows under a new version and then one small commit file.  Readers use
committed versions alone, so a refresh that is stopped leaves the earlier summary in place.
They open the last whole version and at most 20 merges after it, however many there were before.
"""

from __future__ import annotations

import re
import time
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.operators.rollups import DAILY, MONTHLY, sort_summary
from tripflow.schema import SUMMARY_COLUMNS, SUMMARY_STORE_SCHEMA

STORE_COLUMNS = SUMMARY_COLUMNS + ["grain"]
# After this many merges in a row the summaries are written whole.
MOST_MERGES = 20
COMMIT_PATH = r"/grains=([^/]+)/whole=(\w+)/version=(\d+)/write=(\w+)/"
STORED_SCHEMA = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in SUMMARY_STORE_SCHEMA)}, present boolean, write string"


class SummaryStore:
    """Both summaries at ``path``; ``date`` is text (``yyyy-MM-dd`` or ``yyyy-MM``)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def ensure(self) -> SummaryStore:
        """Ready for refreshes: a store without any reads as empty, so nothing is written."""
        return self

    def _add(self, rows: DataFrame, grains: list[str], version: int, whole: bool) -> None:
        """Write a version, then its commit.

        A summary has a few rows per period, so one task writes it.  The commit is an all but
        empty file whose path says everything: readers list commits without opening any.
        """
        folder = f"version={version}/write={uuid.uuid4().hex}"
        rows.select(*STORE_COLUMNS, "present").coalesce(1).write.parquet(f"{self.path}/rows/{folder}")
        kind = f"grains={'+'.join(sorted(grains))}/whole={str(whole).lower()}"
        self.spark.range(1).coalesce(1).write.json(f"{self.path}/commits/{kind}/{folder}")

    def current(self) -> dict[str, list[tuple[int, str]]]:
        """Versions that hold each summary: its newest whole one and the merges since, oldest first."""
        try:
            commits = self.spark.read.schema("id long").option("recursiveFileLookup", True).json(f"{self.path}/commits")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        found: dict[str, list[tuple[int, str, bool]]] = {}
        for file in commits.inputFiles():
            grains, whole, version, write = re.search(COMMIT_PATH, file).groups()
            for grain in re.split(r"\+|%2B", grains):
                found.setdefault(grain, []).append((int(version), write, whole == "true"))
        current = {}
        for grain, versions in found.items():
            reloads = [version for version in versions if version[2]]
            current[grain] = [version[:2] for version in sorted(versions) if not reloads or version >= max(reloads)]
        return current

    def read(self) -> DataFrame:
        """Of each period the rows of its newest version since the last whole reload."""
        parts = []
        for grain, versions in self.current().items():
            order = {write: number for number, (_, write) in enumerate(versions)}
            paths = [f"{self.path}/rows/version={version}/write={write}" for version, write in versions]
            stored = self.spark.read.schema(STORED_SCHEMA).option("basePath", f"{self.path}/rows").parquet(*paths)
            number = F.element_at(F.create_map(*[F.lit(part) for item in order.items() for part in item]), F.col("write"))
            newest = F.max("number").over(Window.partitionBy("date"))
            rows = stored.where(F.col("grain") == grain).withColumn("number", number).withColumn("newest", newest)
            parts.append(rows.where("number = newest and present").select(*STORE_COLUMNS))
        return reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], SUMMARY_STORE_SCHEMA)

    def read_grain(self, grain: str) -> DataFrame:
        """One summary, ``date`` typed for its grain, sorted by date."""
        rows = self.read().where(F.col("grain") == grain)
        date = F.col("date").cast("date") if grain == DAILY else F.col("date")
        return sort_summary(rows.select(date.alias("date"), *SUMMARY_COLUMNS[1:]))

    def daily(self) -> DataFrame:
        return self.read_grain(DAILY)

    def monthly(self) -> DataFrame:
        return self.read_grain(MONTHLY)

    def replace(
        self, daily: DataFrame | None = None, monthly: DataFrame | None = None, version: int | None = None
    ) -> None:
        """Reload the given summaries whole, in one commit; one that is left out keeps its rows.

        ``version`` is the time (in ns) from which the given rows are; the latest counts.
        """
        given = {grain: rows for grain, rows in ((DAILY, daily), (MONTHLY, monthly)) if rows is not None}
        if given:
            rows = reduce(DataFrame.unionByName, (as_stored(rows, grain) for grain, rows in given.items()))
            self._add(rows, list(given), version or time.time_ns(), whole=True)

    def merge(self, grain: str, fresh: DataFrame, touched: DataFrame) -> None:
        """Replace the periods in ``touched`` (one column, ``date``) by their rows in ``fresh``.

        Nothing is written for other periods.  A touched period without fresh rows disappears.
        """
        self.merge_all({grain: (fresh, touched)})

    def merge_all(self, changes: dict[str, tuple[DataFrame, DataFrame]]) -> None:
        """``merge`` for several summaries at once: ``fresh`` and ``touched`` by grain, in one commit."""
        parts = []
        for grain, (fresh, touched) in changes.items():
            gone = touched.select(F.col("date").cast("string").alias("date"), F.lit(grain).alias("grain")).distinct()
            parts += [as_stored(fresh, grain), gone.withColumn("present", F.lit(False))]
        merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
        self._add(merged, list(changes), time.time_ns(), whole=False)
        version = time.time_ns()
        if max(map(len, self.current().values())) > MOST_MERGES:
            self.replace(**{grain: self.read_grain(grain) for grain in (DAILY, MONTHLY)}, version=version)


def as_stored(summary: DataFrame, grain: str) -> DataFrame:
    """Summary rows in the stored layout."""
    date = F.col("date").cast("string").alias("date")
    return summary.select(date, *SUMMARY_COLUMNS[1:], F.lit(grain).alias("grain"), F.lit(True).alias("present"))
