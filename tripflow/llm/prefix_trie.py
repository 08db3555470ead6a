"""The trie of conversation beginnings: who shares which first turns, and what sharing saves.

Conversations are sorted by their turns, so all that begin alike stand side by side.  For each
neighbouring pair only the length of the common beginning is kept.  Every beginning then finds
its first and last member on its own, by binary search over range minima of these lengths.

The sorted rows are worked through in blocks.  A beginning that touches a block's edge may go
on in the next one: its parts are put together afterwards, along with what the common beginning
of two neighbouring blocks changes.  There are few of these, a conversation's length per edge.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5, sha256
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.common import stored

# A block ends after this many turns; one conversation is never divided.
BLOCK_TURNS = 1 << 18
DIGEST = 16
WORD = r"[^\x20\x09-\x0D]+"


def conversation_paths(turns: DataFrame, others: DataFrame | None) -> DataFrame:
    """One row per conversation: ``path``, the digests of its turns in order, and their ``words``."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    # Turns with equal numbers stand in the order of role and digest.
    turn = F.struct("turn", role.alias("role"), digest.alias("digest"), F.regexp_count(text, F.lit(WORD)).alias("words"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if others is not None:
        rows = rows.unionByName(others.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    # ``collect_list`` leaves out the nulls of conversations without turns.
    lists = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return lists.select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.words").alias("words"))


NODES = {
    "block": pa.int64(),
    "slot": pa.int32(),
    "parent_slot": pa.int32(),
    "depth": pa.int64(),
    "conv_id": pa.int64(),
    "parent_conv_id": pa.int64(),
    "n_convs": pa.int64(),
    "n_children": pa.int64(),
    "n_leaves": pa.int64(),
    "saved_tokens": pa.int64(),
    # The digest of the ids that end here; of beginnings that may go on, the ids themselves.
    "ends": pa.string(),
    # Digests of the beginning and its parent, only where they may go on in another block.
    "prefix": pa.binary(),
    "parent_prefix": pa.binary(),
    # The block's first and last path, and the words of the first; on its root alone.
    "first_path": pa.binary(),
    "last_path": pa.binary(),
    "first_words": pa.list_(pa.int64()),
}
NODES_DDL = (
    "block long, slot int, parent_slot int, depth long, conv_id long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, ends string, prefix binary, parent_prefix binary, "
    "first_path binary, last_path binary, first_words array<bigint>"
)
NO_ENDS = sha256(b"").hexdigest()


def prefix_digests(path: bytes) -> list[bytes]:
    """Digest of every beginning of a path, from the empty one on."""
    state, found = md5(), [md5().digest()]
    for at in range(0, len(path), DIGEST):
        state.update(path[at : at + DIGEST])
        found.append(state.digest())
    return found


def common_length(first: bytes, second: bytes) -> int:
    """Number of turns that two paths begin with alike."""
    size = min(len(first), len(second)) // DIGEST * DIGEST
    a, b = (np.frombuffer(path, np.uint8, size).reshape(-1, DIGEST) for path in (first, second))
    differing = (a != b).any(axis=1)
    return int(differing.argmax()) if differing.any() else len(differing)


class SparseTable:
    """Range minima over an array, each answered from two overlapping runs of doubled length."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while len(self.levels[-1]) > 1 << (len(self.levels) - 1):
            last, span = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-span], last[span:]))

    def minimum(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Minima over ``first`` to ``last``, both included."""
        level = np.frexp(last - first + 1)[1] - 1
        found = np.empty(len(first), self.levels[0].dtype)
        for one in np.unique(level):
            rows = level == one
            found[rows] = np.minimum(self.levels[one][first[rows]], self.levels[one][last[rows] - (1 << one) + 1])
        return found

    def reach(self, start: np.ndarray, least: np.ndarray, step: int) -> np.ndarray:
        """How many values in a row from ``start`` on (backwards for ``step`` -1) are at least ``least``."""
        reached = np.zeros(len(start), np.int64)
        for level in reversed(range(len(self.levels))):
            values, span = self.levels[level], 1 << level
            at = start + step * reached - (span - 1 if step < 0 else 0)
            inside = (at >= 0) & (at < len(values))
            going = inside & (values[np.where(inside, at, 0)] >= least)
            reached += going * span
        return reached


def neighbour_lengths(paths: list[bytes], lengths: np.ndarray) -> np.ndarray:
    """Common turns of each path with the one before; -1 for the first."""
    flat = np.frombuffer(b"".join(paths), f"V{DIGEST}") if lengths.any() else np.empty(0, f"V{DIGEST}")
    begins = np.concatenate([[0], np.cumsum(lengths)])[:-1]
    shorter = np.minimum(lengths[:-1], lengths[1:])
    pair = np.repeat(np.arange(len(shorter)), shorter)
    place = np.arange(len(pair)) - np.repeat(np.cumsum(shorter) - shorter, shorter)
    differing = flat[begins[pair] + place] != flat[begins[pair + 1] + place]
    common = shorter.copy()
    np.minimum.at(common, pair[differing], place[differing])
    return np.concatenate([[-1], common])


def block_nodes(block: int, ids: np.ndarray, paths: list[bytes], words: np.ndarray) -> pa.RecordBatch:
    """All beginnings in a block of sorted conversations.

    The beginnings new with a conversation are those longer than what it shares with the one
    before.  Savings follow from running totals: every member but the first repeats the words
    that it shares with its predecessor.
    """
    count = len(ids)
    lengths = np.array([len(path) // DIGEST for path in paths], np.int64)
    common = neighbour_lengths(paths, lengths)
    table, smallest = SparseTable(common), SparseTable(ids)

    fresh = lengths - common
    slots = np.cumsum(fresh) - fresh
    first = np.repeat(np.arange(count), fresh)
    depth = np.arange(len(first)) - np.repeat(slots, fresh) + common[first] + 1
    last = first + table.reach(first + 1, depth, 1)
    # The parent is one turn shorter; its first member may stand further to the left.
    parent_first = first - table.reach(first, depth - 1, -1)
    parent = np.where(depth > 0, slots[parent_first] + depth - 2 - common[parent_first], -1)

    word_sums = np.concatenate([[0], np.cumsum(words)])
    begins = np.cumsum(lengths) - lengths
    repeated = word_sums[begins + np.maximum(common, 0)] - word_sums[begins]
    repeated_sums = np.cumsum(repeated)
    before = word_sums[begins[first] + np.maximum(depth - 1, 0)] - word_sums[begins[first]]
    members = last - first + 1
    saved = repeated_sums[last] - repeated_sums[first] - (members - 1) * before

    following = np.append(common[1:], -1)
    leaf_sums = np.concatenate([[0], np.cumsum(following < lengths)])
    own = smallest.minimum(first, last)
    touching = (first == 0) | (last == count - 1)

    # Equal conversations stand together, ids ascending.
    ends: list[str] = np.where(touching, "", NO_ENDS).tolist()
    changes = np.flatnonzero((common[1:] != lengths[:-1]) | (common[1:] != lengths[1:])) + 1
    for begin, end in pairwise([0, *changes.tolist(), count]):
        slot = slots[begin] + lengths[begin] - common[begin] - 1
        listed = ",".join(map(str, ids[begin:end].tolist()))
        ends[slot] = listed if touching[slot] else sha256(listed.encode()).hexdigest()

    prefixes: list[bytes | None] = [None] * len(first)
    parent_prefixes: list[bytes | None] = [None] * len(first)
    edge_digests = {0: prefix_digests(paths[0]), count - 1: prefix_digests(paths[-1])}
    for slot in np.flatnonzero(touching).tolist():
        digests = edge_digests[0 if first[slot] == 0 else count - 1]
        prefixes[slot] = digests[depth[slot]]
        if depth[slot]:
            parent_prefixes[slot] = digests[depth[slot] - 1]
    inner = (parent >= 0) & ~touching[parent]
    columns = [
        np.full(len(first), block),
        np.arange(len(first)),
        pa.array(parent, mask=parent < 0),
        depth,
        own,
        pa.array(own[parent], mask=~inner),
        members,
        np.bincount(parent[parent >= 0], minlength=len(first)),
        leaf_sums[last + 1] - leaf_sums[first],
        saved,
        ends,
        prefixes,
        parent_prefixes,
        *([value] + [None] * (len(first) - 1) for value in (paths[0], paths[-1], words[: lengths[0]].tolist())),
    ]
    return as_batch(columns)


def as_batch(columns: list) -> pa.RecordBatch:
    arrays = []
    for column, kind in zip(columns, NODES.values(), strict=True):
        arrays.append(column.cast(kind) if isinstance(column, pa.Array) else pa.array(column, kind))
    return pa.RecordBatch.from_arrays(arrays, list(NODES))


def block_changes(block: int, last_path: bytes, first_path: bytes, first_words: list[int]) -> list[tuple]:
    """What each beginning common to two neighbouring blocks gains or loses when its parts are added up."""
    shared = common_length(last_path, first_path)
    sums = np.concatenate([[0], np.cumsum(first_words)]).astype(np.int64).tolist()
    extended = shared == len(last_path) // DIGEST
    digests = prefix_digests(first_path[: shared * DIGEST])
    return [
        (digest, -int(depth < shared), -int(extended), sums[shared] - sums[max(depth - 1, 0)])
        for depth, digest in enumerate(digests)
    ]


def nodes_of_blocks(paths: DataFrame, block_turns: int) -> DataFrame:
    """Beginnings found in each block of the sorted conversations."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, ids, found, words, turns = 0, [], [], [], 0

        def block() -> pa.RecordBatch:
            return block_nodes((task << 32) + blocks, np.array(ids, np.int64), found, np.array(words, np.int64))

        for batch in batches:
            for conv_id, path, own_words, task in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                ids.append(conv_id)
                found.append(path)
                words += own_words
                turns += len(own_words) + 1
                if turns >= block_turns:
                    yield block()
                    blocks, ids, found, words, turns = blocks + 1, [], [], [], 0
        if ids:
            yield block()

    laid = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    return laid.select("conv_id", "path", "words", F.spark_partition_id().cast("long").alias("task")).mapInArrow(find, NODES_DDL)


def merged_nodes(found: DataFrame) -> DataFrame:
    """One row for each beginning that touches a block's edge, over all blocks."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                changes = block_changes(**row)
                columns = dict.fromkeys(NODES, [None] * len(changes))
                columns["prefix"], columns["n_children"], columns["n_leaves"], columns["saved_tokens"] = zip(*changes, strict=True)
                columns["block"] = [row["block"]] * len(changes)
                yield as_batch(list(columns.values()))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, parts in groupby(rows, key=lambda row: row["prefix"]):
            merged, ends, listed = None, sha256(), False
            for part in parts:
                if part["ends"]:
                    ends.update(("," if listed else "").encode() + part["ends"].encode())
                    listed = True
                if merged is None:
                    merged = part
                    continue
                for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    merged[name] = (merged[name] or 0) + (part[name] or 0)
                for name in ("depth", "conv_id", "parent_prefix"):
                    known = [value for value in (merged[name], part[name]) if value is not None]
                    merged[name] = min(known, default=None)
            merged["ends"] = ends.hexdigest()
            yield as_batch([[merged[name]] for name in NODES])

    # One row per block, so this window stays small at any size.
    edges = found.where("slot = 0").select("block", "last_path", "first_path", "first_words")
    following = Window.orderBy("block")
    pairs = edges.select(
        "block",
        "last_path",
        F.lead("first_path").over(following).alias("first_path"),
        F.lead("first_words").over(following).alias("first_words"),
    )
    changes = pairs.where("first_path is not null").mapInArrow(compare, NODES_DDL)
    parts = found.where("prefix is not null").withColumns({name: F.lit(None).cast(found.schema[name].dataType) for name in ("first_path", "last_path", "first_words")})
    return parts.unionByName(changes).repartition("prefix").sortWithinPartitions("prefix", "block").mapInArrow(merge, NODES_DDL)


COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns`` and who shares it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  Turns are
    ordered by ``turn`` (null first), equal ones by role and text; null roles and texts count as
    empty, and rows without ``conv_id`` are left out.  ``conversations`` may name further
    ``conv_id`` s, which then count as conversations without turns if they have none.

    Returns one row per beginning, from the empty one on: ``conv_id`` (smallest member), ``depth``
    in turns, ``parent_conv_id``, ``n_convs`` (members), ``n_children``, ``n_leaves`` (beginnings
    from here on that nobody continues), ``saved_tokens`` (words that need not be processed
    again where members share them, from this turn on) and ``ends_sha256`` (of the ids that end
    here, ascending, joined by commas).  Without conversations there are no rows.
    """
    paths = stored(conversation_paths(turns, conversations), "paths")
    found = stored(nodes_of_blocks(paths, block_turns), "block-nodes")
    merged = stored(merged_nodes(found), "shared-nodes")
    known = merged.select("prefix", F.col("conv_id").alias("parent_of_all"))
    upper = merged.join(known.withColumnRenamed("prefix", "parent_prefix"), "parent_prefix", "left")
    slots = found.where("prefix is not null").select("block", F.col("slot").alias("parent_slot"), "prefix").join(known, "prefix")
    inner = found.where("prefix is null")
    below = inner.where("parent_conv_id is null").join(slots, ["block", "parent_slot"])
    result = [*COLUMNS, F.col("ends").alias("ends_sha256")]
    parts = [frame.withColumn("parent_conv_id", F.col("parent_of_all")).select(result) for frame in (upper, below)]
    return parts[0].unionByName(parts[1]).unionByName(inner.where("parent_conv_id is not null").select(result))
