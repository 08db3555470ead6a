"""Compare the rows of each bucket pair by pair inside tasks, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.common import stored, with_membership

BLOCK_ROWS = 512
PAIRS_AT_ONCE = 200_000


def in_blocks(
    members: DataFrame,
    key: str,
    id_col: str,
    block_size: int = BLOCK_ROWS,
    size_col: str | None = None,
    all_shared: bool = False,
) -> DataFrame:
    """Lay out the buckets of ``key`` for comparison: buckets of one row are left out.

    A large bucket is dealt into blocks by id.  Each pair of blocks becomes a cell of at most
    about twice ``block_size``, so no bucket lands in one task.  Rows count as 1, or as what
    ``size_col`` says.  Adds the columns ``first``, ``second`` (the cell's blocks) and ``own``
    (the row's block).  Where hardly any bucket has only one row, ``all_shared`` saves the
    step that finds these before the shuffle.
    """
    size = F.sum(size_col) if size_col else F.count("*")
    sizes = stored(
        members.groupBy(F.col(key).alias("_key"))
        .agg(F.count("*").alias("n"), size.alias("size"))
        .where("n > 1")
        .select("_key", F.least("n", F.ceil(F.col("size") / block_size)).cast("int").alias("blocks")),
        "bucket-sizes",
    )
    shared = members
    if not all_shared:
        shared = with_membership(members, F.col(key), sizes.select("_key"), "_shared").where("_shared").drop("_shared")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (
        shared.join(sizes, F.col(key) == F.col("_key"))
        .withColumn("own", F.pmod(F.xxhash64(F.lit("block"), F.col(id_col)), F.col("blocks")).cast("int"))
        .withColumn("other", other)
        .withColumn("first", F.least("own", "other"))
        .withColumn("second", F.greatest("own", "other"))
        .drop("_key", "blocks", "other")
    )


def whole_cells(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete cells, and for each row the number of the row after its cell."""
    waiting = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        waiting = pa.concat_tables([waiting, table]) if waiting is not None else table
        ends = cell_ends(waiting, key)
        last = int(np.searchsorted(ends, waiting.num_rows))
        if last:
            yield waiting.slice(0, last).combine_chunks(), ends[:last]
            waiting = waiting.slice(last)
    if waiting is not None and waiting.num_rows:
        yield waiting.combine_chunks(), cell_ends(waiting, key)


def cell_ends(table: pa.Table, key: str) -> np.ndarray:
    changes = np.zeros(max(0, table.num_rows - 1), bool)
    for name in (key, "first", "second"):
        values = table[name].to_numpy()
        changes |= values[1:] != values[:-1]
    bounds = np.append(np.flatnonzero(changes) + 1, table.num_rows)
    return np.repeat(bounds, np.diff(bounds, prepend=0))


def cell_pairs(table: pa.Table, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of all pairs to compare, a bounded number at a time.

    In a cell of two blocks only rows of different blocks meet; each block has a cell of its own.
    """
    own, first, second = (table[name].to_numpy() for name in ("own", "first", "second"))
    partners = ends - np.arange(len(ends)) - 1
    reached = np.cumsum(partners)
    begin = 0
    while begin < len(ends):
        done = reached[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(reached, done + PAIRS_AT_ONCE, "right")))
        counts = partners[begin:end]
        left = np.repeat(np.arange(begin, end), counts)
        right = np.arange(len(left)) - np.repeat(np.cumsum(counts) - counts, counts) + left + 1
        meets = (first[left] == second[left]) | (own[left] != own[right])
        if meets.any():
            yield left[meets], right[meets]
        begin = end


def compare_cells(cells: DataFrame, key: str, compare: Callable, schema: str) -> DataFrame:
    """Bring each cell's rows together and run ``compare(table, pairs, ends)`` on them.

    It returns record batches of ``schema``.
    ``pairs`` yields row numbers of pairs within the table; ``ends`` is as in ``whole_cells``.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, ends in whole_cells(batches, key):
            yield from compare(table, cell_pairs(table, ends), ends)

    place = [key, "first", "second"]
    return cells.repartition(*place).sortWithinPartitions(*place).mapInArrow(work, schema)
