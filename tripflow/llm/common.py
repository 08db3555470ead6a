"""Building blocks shared by the operators: stored steps, bounded key filters, components."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.session import new_work_dir

# A key filter has 2**25 bits in pages of 2**15: 4 MiB at most, whatever the number of keys.
FILTER_BITS = 25
PAGE_SLOTS = 1 << 15


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to the cluster's shared folder and read them back.

    Cuts the lineage: a lost executor costs a reread, not a recomputation.  Plans stay small
    in loops too, since nothing that the optimizer inferred about ``rows`` is carried on.
    """
    path = new_work_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def in_parts(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Arrow batches in parts of at most ``rows`` rows, so that work on texts needs little memory at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def with_membership(rows: DataFrame, key: Column, keys: DataFrame, flag: str, slots: int = 1 << FILTER_BITS) -> DataFrame:
    """Add boolean ``flag``: false only where ``key`` is surely not in ``keys``.

    ``keys`` has one column, of the type of ``key``.  They are folded into a bitmap of
    ``slots`` bits, which is broadcast.  With very many keys more rows pass than need to,
    but none is missed, so callers still join the flagged rows exactly.  The unflagged
    rows need no shuffle at all.
    """
    slot = F.pmod(F.xxhash64(F.col(keys.columns[0])), F.lit(slots))
    pages = (
        keys.where(F.col(keys.columns[0]).isNotNull())
        .select(slot.alias("_slot"))
        .groupBy(F.expr(f"_slot div {PAGE_SLOTS}").alias("_page"))
        .agg(F.bitmap_construct_agg(F.col("_slot") % PAGE_SLOTS).alias("_bits"))
    )
    own, page, bits, byte = unused_names(rows, 4)
    slot = F.pmod(F.xxhash64(key), F.lit(slots))
    hit = F.expr(f"substring({bits}, cast({own} % {PAGE_SLOTS} div 8 as int) + 1, 1)")
    return (
        rows.withColumn(own, F.when(key.isNotNull(), slot))
        .join(F.broadcast(pages.toDF(page, bits)), F.expr(f"{own} div {PAGE_SLOTS}") == F.col(page), "left")
        .withColumn(byte, F.conv(F.hex(hit), 16, 10).cast("int"))
        .withColumn(flag, F.coalesce(F.expr(f"shiftright({byte}, cast({own} % 8 as int)) & 1") == 1, F.lit(False)))
        .drop(own, page, bits, byte)
    )


def unused_names(rows: DataFrame, number: int) -> list[str]:
    """Names for helper columns that no column of ``rows`` has."""
    taken = {name.lower() for name in rows.columns}
    return list(islice((name for name in map("_{}".format, count()) if name not in taken), number))


def without_keys(rows: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """Rows whose ``key`` is not in the one-column frame ``dropped``; only suspects are shuffled."""
    flagged = with_membership(rows, F.col(key), dropped, "_suspect")
    suspects = flagged.where("_suspect").join(dropped.toDF(key), key, "left_anti")
    return flagged.where("not _suspect").unionByName(suspects).select(*rows.columns)


def class_sample(rows: DataFrame, label: str, key: Column, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each value of ``label``, chosen by a hash of ``key``.

    Rows without a label are left out.  The choice depends on the rows alone, so a
    repeated task picks the same ones.
    """
    labelled = rows.where(F.col(label).isNotNull())
    counts = labelled.groupBy(F.col(label).alias("_class")).agg(F.count("*").alias("_rows"))
    # One row per class, so rows stay where they are, however common their class is.
    share = F.pmod(F.xxhash64(key), F.lit(1_000_000)) * F.col("_rows") < F.lit(per_class * 1_000_000)
    return labelled.join(F.broadcast(counts), F.col(label) == F.col("_class")).where(share).drop("_class", "_rows")


def connected_components(links: DataFrame) -> DataFrame:
    """Component of each linked node: columns ``node`` and ``component`` (its smallest node).

    ``links`` has two columns of node ids.  Each pass points every node at the neighbour
    (or itself) of lowest rank and replaces links by links between those targets.  Ranks are
    the ids and random numbers in turn: groups around their smallest node vanish in the
    first pass, and long chains shrink by a constant factor in every second one, so few
    passes are needed.  All sides stay distributed.
    """
    left, right = links.columns
    edges = stored(links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a != b"), "links")
    members = None
    turn = 0
    while not edges.isEmpty():

        def rank(column: str, turn: int = turn) -> Column:
            place = F.xxhash64(F.lit(turn), F.col(column)) if turn % 2 else F.col(column)
            return F.struct(place.alias("rank"), F.col(column).alias("id"))

        targets = stored(
            edges.union(edges.select("b", "a"))
            .groupBy("a")
            .agg(F.min(rank("b")).alias("best"))
            .select(F.col("a").alias("node"), F.least(rank("a"), F.col("best"))["id"].alias("root")),
            "targets",
        )
        edges = edges.join(targets.toDF("a", "a_root"), "a").join(targets.toDF("b", "b_root"), "b")
        edges = edges.select(F.least("a_root", "b_root").alias("a"), F.greatest("a_root", "b_root").alias("b"))
        edges = stored(edges.where("a != b").distinct(), "links")
        if members is None:
            members = targets
        else:
            onward = members.join(targets.toDF("root", "next"), "root", "left")
            members = stored(onward.select("node", F.coalesce("next", "root").alias("root")), "members")
        turn += 1
    if members is None:
        return edges.toDF("node", "component")
    smallest = stored(members.groupBy("root").agg(F.min("node").alias("component")), "components")
    return members.join(smallest, "root").select("node", "component")
