"""Near-duplicate texts: MinHash bands, sequential Bayesian pruning and exact confirmation."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tripflow.llm.cells import compare_cells, in_blocks
from tripflow.llm.common import connected_components, stored, with_membership, without_keys
from tripflow.llm.words import scrambled, sequence_hashes, word_hashes

SHINGLE = 5
# Texts are linked at this similarity, in hundredths of the union, unless told otherwise.
SIMILAR = 85
HASHES = 192
# Two texts that are just similar enough share no band at most this often.
UNSEEN = 1e-6
BATCH = 32
MISS = 1e-5
# Shingles in a block of texts that are compared in whole: 4 MiB, unless one text has more.
BLOCK_SHINGLES = 1 << 19


def shingles(text: str) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles; A to Z count as lower case.

    A text of fewer words has its whole word sequence as one shingle, an empty one none.
    """
    values = word_hashes(text.encode("utf-8", "replace").lower().split())
    return np.unique(scrambled(sequence_hashes(values, min(SHINGLE, len(values)) or 1)))


@cache
def factors() -> np.ndarray:
    return np.random.default_rng(85).integers(0, 1 << 63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)


def signature(found: np.ndarray) -> bytes:
    """One byte of each of the text's minimum hashes."""
    lowest = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for begin in range(0, len(found), 1024):
        lowest = np.minimum(lowest, (found[begin : begin + 1024, None] * factors()).min(axis=0))
    return (scrambled(lowest) & np.uint64(255)).astype(np.uint8).tobytes()


@cache
def band_rows(percent: int) -> int:
    """Hashes in a band: as many as possible while similar texts still meet in one."""
    fitting = (rows for rows in range(16, 1, -1) if (1 - (percent / 100) ** rows) ** (HASHES // rows) <= UNSEEN)
    return next(fitting, 1)


@cache
def fewest_matches(similar: float) -> list[int]:
    """Matches that a pair needs after each batch of hashes to stay in the race.

    With fewer, the chance that its similarity reaches ``similar`` is below ``MISS``, given a
    uniform prior.  That chance is a binomial sum, as the posterior is a beta distribution.
    """
    needed = []
    for seen in range(BATCH, HASHES + 1, BATCH):
        places = np.arange(seen + 2)
        logs = np.concatenate([[0.0], np.cumsum(np.log(np.arange(1, seen + 2)))])
        chance = np.exp(logs[-1] - logs - logs[::-1] + places * np.log(similar) + places[::-1] * np.log(1 - similar))
        needed.append(int(np.searchsorted(np.cumsum(chance), MISS)))
    return needed


def surviving(
    signatures: np.ndarray, left: np.ndarray, right: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs that no batch of hashes rules out, and their number of matches."""
    matches = np.zeros(len(left), np.int32)
    for batch, needed in enumerate(fewest_matches(percent / 100)):
        part = signatures[:, batch * BATCH : (batch + 1) * BATCH]
        matches += (part[left] == part[right]).sum(axis=1, dtype=np.int32)
        alive = matches >= needed
        left, right, matches = left[alive], right[alive], matches[alive]
    return left, right, matches


def sketch(docs: DataFrame) -> DataFrame:
    """For columns ``id text``: ``id``, ``n`` shingles, ``digest`` of their set and ``signature``."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, signatures = [], [], []
            for text in batch.column(1):
                found = shingles(text.as_py() or "")
                sizes.append(len(found))
                digests.append(xxh3_128_digest(found.tobytes()) if len(found) else None)
                signatures.append(signature(found) if len(found) else None)
            columns = [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "n", "digest", "signature"])

    return docs.mapInArrow(work, "id long, n long, digest binary, signature binary")


def pairs_apart(
    table: pa.Table, pairs: Iterator, percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows and matches of the pairs that pass the Bayesian test and are not in one component.

    Each pair is taken in the first band it shares.
    """
    signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(-1, HASHES)
    component, band = table["component"].to_numpy(), table["band"].to_numpy()
    rows = band_rows(percent)
    banded = HASHES // rows * rows
    for left, right in pairs:
        apart = component[left] != component[right]
        left, right, matches = surviving(signatures, left[apart], right[apart], percent)
        equal = (signatures[left] == signatures[right])[:, :banded].reshape(-1, banded // rows, rows).all(axis=2)
        first = equal.argmax(axis=1) == band[left]
        yield left[first], right[first], matches[first]


def best_partners(cells: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a b``: every text with one partner of smaller id in each bucket.

    It is the smallest among those that are almost surely similar, so that large groups
    gather around few texts.  Without such a partner it is the likeliest one.
    """
    sure = HASHES * (percent + 100) / 200

    def compare(table: pa.Table, pairs: Iterator, ends: np.ndarray) -> Iterator[pa.RecordBatch]:
        ids = table["id"].to_numpy()
        for left, right, matches in pairs_apart(table, pairs, percent):
            low, high = np.minimum(ids[left], ids[right]), np.maximum(ids[left], ids[right])
            best = np.lexsort((low, -np.where(matches >= sure, HASHES, matches), high))
            best = best[np.unique(high[best], return_index=True)[1]]
            yield pa.RecordBatch.from_arrays([pa.array(low[best]), pa.array(high[best])], ["a", "b"])

    return compare_cells(cells, "key", compare, "a long, b long").distinct()


def shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``id`` and whole set of ``shingles`` of the texts in ``wanted``, a frame of distinct ids."""
    wanted = stored(wanted.toDF("wanted"), "wanted")
    texts = with_membership(docs, F.col("id"), wanted, "_wanted").where("_wanted").drop("_wanted")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(text.as_py() or "").tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["id", "shingles"])

    known = texts.join(wanted, F.col("id") == F.col("wanted"), "left_semi").mapInArrow(sets, "id long, shingles binary")
    return stored(known.distinct(), "shingles")


def similar(one: np.ndarray, two: np.ndarray, percent: int) -> bool:
    """Whether two sets of shingles are similar enough to link their texts."""
    if 100 * min(len(one), len(two)) < percent * max(len(one), len(two)):
        return False
    both = len(np.intersect1d(one, two, assume_unique=True))
    return 100 * both >= percent * (len(one) + len(two) - both)


def confirmed(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole shingle sets are similar enough; texts are read for these alone."""
    pairs = stored(pairs, "pairs")
    known = shingle_sets(docs, pairs.select("a").union(pairs.select("b")).distinct())

    def overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = zip(batch["left"], batch["right"], strict=True)
            keep = [similar(*(np.frombuffer(side.as_py(), np.uint64) for side in pair), percent) for pair in sides]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both = pairs.join(known.toDF("a", "left"), "a").join(known.toDF("b", "right"), "b")
    return stored(both.select("a", "b", "left", "right").mapInArrow(overlap, "a long, b long"), "confirmed")


def links_apart(cells: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Links ``a b`` between components, joining all those between which a similar pair exists.

    Texts that have a candidate in another component are brought together again, with their
    whole shingle sets, and compared there.  A task only returns links that join something
    new, so their number stays below that of the texts, however many pairs it compares.
    """

    def contest(table: pa.Table, pairs: Iterator, ends: np.ndarray) -> Iterator[pa.RecordBatch]:
        rows = table.select(["key", "band", "id", "component", "signature"])
        for left, right, _ in pairs_apart(table, pairs, percent):
            yield from rows.take(pa.array(np.union1d(left, right))).to_batches()

    schema = "key long, band int, id long, component long, signature binary"
    contested = stored(compare_cells(cells, "key", contest, schema).dropDuplicates(["key", "id"]), "contested")
    known = shingle_sets(docs, contested.select("id").distinct())
    sizes = known.groupBy("id").agg(F.sum(F.octet_length("shingles") / 8).alias("size"))
    blocks = in_blocks(contested.join(sizes, "id"), "key", "id", BLOCK_SHINGLES, "size", all_shared=True)

    def link(table: pa.Table, pairs: Iterator, ends: np.ndarray) -> Iterator[pa.RecordBatch]:
        sets = [np.frombuffer(found.as_py(), np.uint64) for found in table["shingles"]]
        component = table["component"].to_pylist()
        above: dict[int, int] = {}

        def root(node: int) -> int:
            while node in above:
                node = above[node]
            return node

        links = []
        for left, right, matches in pairs_apart(table, pairs, percent):
            likeliest = np.argsort(-matches, kind="stable")
            for one, two in zip(left[likeliest].tolist(), right[likeliest].tolist(), strict=True):
                low, high = sorted((root(component[one]), root(component[two])))
                if low != high and similar(sets[one], sets[two], percent):
                    above[high] = low
                    links.append((low, high))
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return stored(compare_cells(blocks.join(known, "id"), "key", link, "a long, b long"), "links-apart")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = SIMILAR
) -> DataFrame:
    """Groups of texts linked by a shingle similarity of at least ``percent`` hundredths.

    1. Texts with the same shingle set form a class and go on as one, under its smallest id.
    2. Classes that share a band of MinHash values are compared inside tasks.  After every 32
       values, pairs are pruned whose chance to be similar enough has become too small.
    3. Survivors are confirmed on their whole shingle sets.

    Steps 2 and 3 run twice.  First every text names only one partner in each bucket, which
    joins most of a large group; then all pairs between texts still apart are compared, and
    confirmed where they meet.  So no group is torn, and none emits all its pairs.

    Returns one row per input row: ``id_col``, ``n_shingles``, ``component_id`` (the smallest
    id in the group, or its own) and ``kept`` (these are equal).  Ids are integers.  Texts
    without words link with nothing; rows that share an id count as one document.  A row
    without an id is kept and links with nothing.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = stored(sketch(rows), "sketches")
    classes = (
        sketches.where("id is not null and n > 0")
        .groupBy("digest")
        .agg(F.min("id").alias("id"), F.count("*").alias("texts"), F.first("signature").alias("signature"))
    )
    classes = stored(classes, "classes")
    rows_in_band = band_rows(percent)
    places = F.expr(f"substring(signature, band * {rows_in_band} + 1, {rows_in_band})")
    banded = (
        classes.select("id", "signature", F.explode(F.sequence(F.lit(0), F.lit(HASHES // rows_in_band - 1))).alias("band"))
        .withColumn("key", F.xxhash64("band", places))
        .select("key", "band", "id", "signature")
    )
    cells = stored(in_blocks(banded, "key", "id").withColumn("component", F.col("id")), "cells")
    links = confirmed(best_partners(cells, percent), rows, percent)
    groups = connected_components(links)
    apart = cells.drop("component").join(groups, F.col("id") == F.col("node"), "left")
    apart = apart.withColumn("component", F.coalesce("component", "id")).drop("node")
    # Only components are joined further, so the texts' own links aren't followed again.
    merged = connected_components(links_apart(apart, rows, percent)).toDF("part", "whole")

    named = classes.join(groups, F.col("id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "id"))
    named = named.join(merged, F.col("component") == F.col("part"), "left")
    named = named.where("texts > 1 or node is not null or part is not null")
    named = named.select("digest", F.coalesce("whole", "component").alias("group"))
    found = sketches.select("id", "n", "digest").join(stored(named, "groups"), "digest", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("group", "id"))
    return found.select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = SIMILAR
) -> DataFrame:
    """``docs`` with one document of each group of near duplicates; all columns are kept."""
    dropped = near_duplicates(docs, id_col, text_col, percent).where("not kept").select(id_col).distinct()
    return without_keys(docs, id_col, dropped)
