"""Near-duplicate embeddings by lattice hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.cells import compare_cells, in_blocks
from tripflow.llm.common import connected_components, stored

SIMILAR = 0.98
TABLES, PROBES = 6, 2
KEYS = TABLES * PROBES
# Lattice spacing for unit vectors of one coordinate's share of length; set for cosine 0.98.
SPACING = 0.424


def nearest_even(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two closest whole-number points with an even coordinate sum."""
    nearest = np.rint(points)
    errors = points - nearest
    steps = np.where(errors < 0, -1.0, 1.0)
    rows = np.arange(len(points))
    worst, second = np.argsort(-np.abs(errors), axis=1)[:, :2].T
    odd = nearest.sum(axis=1) % 2 != 0
    closest, next_best = nearest.copy(), nearest.copy()
    closest[rows[odd], worst[odd]] += steps[rows[odd], worst[odd]]
    next_best[rows, second] += steps[rows, second]
    next_best[rows[~odd], worst[~odd]] += steps[rows[~odd], worst[~odd]]
    return closest, next_best


def lattice_points(points: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` (up to 4) closest E8 points found for each row of 8 coordinates, doubled.

    E8 is the even points together with the even points moved by one half everywhere.
    """
    found = np.stack([*nearest_even(points), *(p + 0.5 for p in nearest_even(points - 0.5))], axis=1)
    distance = ((found - points[:, None]) ** 2).sum(axis=2)
    order = np.argsort(distance, axis=1, kind="stable")[:, :count]
    return (2 * np.take_along_axis(found, order[:, :, None], axis=1)).astype(np.int64)


def lattice_keys(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Keys of each unit vector's own and neighbouring cells in all tables."""
    size = vectors.shape[1]
    random = np.random.default_rng(8)
    keys = []
    for table in range(TABLES):
        directions = np.linalg.qr(random.normal(size=(max(size, 8), 8)))[0][:size]
        offset = random.uniform(0, 1, 8)
        cells = lattice_points(vectors @ directions * np.sqrt(size / 8) / SPACING + offset, PROBES).astype(np.uint64)
        key = np.broadcast_to(labels.astype(np.uint64)[:, None] * np.uint64(TABLES) + np.uint64(table), cells.shape[:2])
        for axis in range(8):
            key = (key ^ (key >> np.uint64(29)) ^ cells[:, :, axis]) * np.uint64(0xBF58476D1CE4E5B9)
        keys.append((key ^ (key >> np.uint64(32))).view(np.int64))
    return np.concatenate(keys, axis=1)


def near_vectors(
    rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """Link vectors of one label whose cosine is at least 0.98.

    Equal vectors of a label go on as one, with their number.  Each is projected to 8 random
    dimensions and decoded to its closest E8 lattice points, in six tables; the second
    closest cell is probed too.  Vectors that share a cell are compared in double precision
    inside tasks, which return each vector's number of links and a group, not the pairs.

    Returns one row per input row: ``id_col``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable) and ``kept`` (it is the own id).  Vectors that
    are null, empty, zero or not finite, and rows without label or id, link with nothing.
    Vectors of different lengths never link.  Ids are integers; rows that repeat an id
    link like other equal vectors and share its component.
    """
    vector = F.col(vector_col).cast("array<double>")
    usable = (
        F.col(id_col).isNotNull()
        & F.col(label_col).isNotNull()
        & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        & F.exists(vector, lambda x: x != 0)
    )
    narrow = rows.select(
        F.col(id_col).cast("long").alias("id"),
        F.when(usable, F.xxhash64(F.col(label_col))).alias("label"),
        F.when(usable, vector).alias("vector"),
    ).withColumn("digest", F.when(F.col("label").isNotNull(), F.sha2(F.to_json(F.struct("label", "vector")), 256)))
    classes = (
        narrow.where("digest is not null")
        .groupBy("digest")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector"))
    )
    # Node numbers must differ even where rows repeat an id, so a class is known by its digest.
    classes = stored(classes.withColumn("node", F.xxhash64("digest")), "vector-classes")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, copies, labels = (batch[name].to_numpy() for name in ("node", "copies", "label"))
            vectors = batch["vector"]
            lengths = np.diff(np.asarray(vectors.offsets))
            for length in np.unique(lengths):
                chosen = np.flatnonzero(lengths == length)
                values = np.asarray(vectors.take(pa.array(chosen)).flatten()).reshape(-1, length)
                # Divide by the largest value first: squares of huge values would overflow.
                values = values / np.abs(values).max(axis=1, keepdims=True)
                values = values / np.linalg.norm(values, axis=1, keepdims=True)
                keys = lattice_keys(values, labels[chosen] ^ length)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(nodes[chosen]),
                        pa.array(copies[chosen]),
                        pa.array([row.tobytes() for row in values], pa.binary()),
                        pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel()), KEYS).cast(pa.list_(pa.int64())),
                    ],
                    ["node", "copies", "vector", "keys"],
                )

    schema = "node long, copies long, vector binary, keys array<long>"
    spread = classes.select("node", "copies", "label", "vector").mapInArrow(hashed, schema)
    members = spread.withColumn("key", F.explode(F.array_distinct("keys")))

    def compare(table: pa.Table, pairs: Iterator, ends: np.ndarray) -> Iterator[pa.RecordBatch]:
        nodes, copies, key = (table[name].to_numpy() for name in ("node", "copies", "key"))
        raw = table["vector"].to_pylist()
        keys = np.asarray(table["keys"].combine_chunks().flatten()).reshape(-1, KEYS)
        links, group = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
        lengths = np.array([len(value) for value in raw])
        width = int(lengths.max())
        vectors = np.frombuffer(b"".join(value.ljust(width, b"\0") for value in raw), np.float64).reshape(len(raw), -1)
        joined = []
        for left, right in pairs:
            close = (lengths[left] == lengths[right]) & (
                np.einsum("ij,ij->i", vectors[left], vectors[right]) >= SIMILAR
            )
            left, right = left[close], right[close]
            # A pair may meet in several cells; it counts in the one with the smallest key.
            common = (keys[left][:, :, None] == keys[right][:, None, :]).any(axis=2)
            smallest = np.where(common, keys[left], np.iinfo(np.int64).max).min(axis=1)
            first = smallest == key[left]
            left, right = left[first], right[first]
            np.add.at(links, left, copies[right])
            np.add.at(links, right, copies[left])
            joined.append(np.stack([left, right]))
        edges = np.concatenate(joined, axis=1) if joined else np.empty((2, 0), np.int64)
        while edges.size:
            before = group.copy()
            lower = np.minimum(group[edges[0]], group[edges[1]])
            np.minimum.at(group, edges[0], lower)
            np.minimum.at(group, edges[1], lower)
            group = group[group]
            if (group == before).all():
                break
        linked = links > 0
        yield pa.RecordBatch.from_arrays(
            [pa.array(nodes[linked]), pa.array(links[linked]), pa.array(nodes[group[linked]])], ["node", "links", "root"]
        )

    found = compare_cells(in_blocks(members, "key", "node"), "key", compare, "node long, links long, root long")
    found = stored(found, "vector-links")
    groups = connected_components(found.select("node", "root").distinct())
    smallest = stored(
        groups.join(classes.select("node", "id"), "node")
        .groupBy("component")
        .agg(F.min("id").alias("lowest")),
        "lowest-ids",
    )
    groups = groups.join(smallest, "component").select("node", "lowest")
    totals = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = stored(
        classes.select("digest", "node", "id", "copies")
        .join(totals, "node", "left")
        .join(groups, "node", "left")
        .where("copies > 1 or links is not null")
        .select(
            "digest",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
            F.coalesce("lowest", "id").alias("lowest"),
        ),
        "vector-groups",
    )
    component = F.when(F.col("id").isNotNull(), F.coalesce("lowest", "id"))
    return narrow.select("id", "digest").join(known, "digest", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )
