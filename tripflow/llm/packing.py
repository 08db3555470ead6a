"""Pack tokenised documents into training windows by Karmarkar-Karp differencing."""

from __future__ import annotations

import base64
import heapq
import json
import os
from collections.abc import Iterator
from functools import cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.common import in_parts

WINDOW = 2048
# Windows balanced together; also the unit in which a task streams its documents.
WINDOWS_PER_GROUP = 64
WORD_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def added_tokens(tokenizer_file: str) -> dict[str, int]:
    """Markers that are one token wherever they stand in a text, such as an end of text."""
    with open(tokenizer_file, encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


class ByteTokenizer:
    """Byte-level BPE over a file of ranks; token ids come as little-endian 32-bit bytes.

    The tokenizer's JSON file lies beside the ranks, under the same name; it has the added tokens.

    A lone space or line feed between two other characters always starts a new token.  So
    a text is encoded word by word, and the ids of words seen before are looked up.  About
    ``limit`` words are remembered, some 40 MB.
    """

    limit = 200_000
    # Texts are taken in parts of about this many characters.
    part = 1 << 20

    def __init__(self, ranks_file: str):
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
        self.added = added_tokens(os.path.splitext(ranks_file)[0] + ".json")
        self.model = tiktoken.Encoding("ranks", pat_str=WORD_SPLIT, mergeable_ranks=ranks, special_tokens=self.added)
        self.opens_word = np.zeros(max(ranks.values()) + 1, bool)
        self.opens_word[[rank for word, rank in ranks.items() if word.startswith(b" ")]] = True
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Token ids of each text."""
        part, size = [], 0
        for text in texts:
            part.append(text)
            size += len(text)
            if size >= self.part:
                yield from self.encode_part(part)
                part, size = [], 0
        yield from self.encode_part(part)

    def encode_part(self, texts: list[str]) -> list[bytes]:
        split = []
        for text in texts:
            words = text.split()
            # Runs of white space and added tokens reach over a word's start; such texts are encoded whole.
            lone = words and len(text) - len("".join(words)) == len(words) - 1
            lone = lone and not any(token in text for token in self.added)
            split.append(text.replace("\n", " \n").split(" ") if lone else None)
        self.learn(set(chain.from_iterable(words[1:] for words in split if words)))
        known = self.known
        return [
            self.whole(text) if words is None else self.whole(words[0]) + b"".join(map(known.__getitem__, words[1:]))
            for text, words in zip(texts, split, strict=True)
        ]

    def whole(self, text: str) -> bytes:
        return np.array(self.model.encode(text, allowed_special="all"), "<u4").tobytes()

    def learn(self, words: set[str]) -> None:
        """Encode the new ones among ``words`` in one go, cut where a token opens with a space."""
        if len(self.known) > self.limit:
            self.known.clear()
        new = [word for word in words if word not in self.known]
        after_line = [word for word in new if word[0] == "\n"]
        self.known.update((word, self.whole(word)) for word in after_line)
        new = [word for word in new if word[0] != "\n"]
        if new:
            ids = np.array(self.model.encode_ordinary(" " + " ".join(new)), "<u4")
            cuts = (4 * np.flatnonzero(self.opens_word[ids])).tolist() + [4 * len(ids)]
            ids = ids.tobytes()
            self.known.update(zip(new, (ids[a:b] for a, b in pairwise(cuts)), strict=True))


def balanced(sizes: list[int], windows: int) -> list[list[int]]:
    """Share items among ``windows`` by multiway differencing; returns item numbers by window.

    Every item starts as a partition of its own.  The two partitions with the largest
    spread are merged again and again, fullest window with emptiest, so imbalances cancel.
    """
    if windows == 1 or not sizes:
        return [list(range(len(sizes)))] + [[] for _ in range(windows - 1)]
    heap = []
    for item, size in enumerate(sizes):
        heap.append((-size, item, [0] * (windows - 1) + [size], [()] * (windows - 1) + [(item,)]))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, order, sums, items = heapq.heappop(heap)
        _, _, other_sums, other_items = heapq.heappop(heap)
        merged = sorted(
            zip(
                (a + b for a, b in zip(sums, reversed(other_sums), strict=True)),
                ((a, b) if a and b else a or b for a, b in zip(items, reversed(other_items), strict=True)),
                strict=True,
            ),
            key=lambda pair: pair[0],
        )
        sums, items = [total for total, _ in merged], [tree for _, tree in merged]
        heapq.heappush(heap, (sums[0] - sums[-1], order, sums, items))
    return [flattened(tree) for tree in heap[0][3]]


def flattened(tree: tuple) -> list[int]:
    found, left = [], [tree]
    while left:
        node = left.pop()
        if isinstance(node, tuple):
            left.extend(node)
        else:
            found.append(node)
    return found


def fill_windows(sizes: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Windows of pieces ``(item, start, length)`` that hold every item, none over ``capacity``.

    Items longer than a window first give up full windows.  The rest is balanced; what a
    window then has too much is cut off and moved to windows with room.  There is room for
    all of it, since the number of windows is the total over the capacity, rounded up.
    """
    full, rests = [], []
    for item, size in enumerate(sizes):
        start = 0
        while size - start >= capacity:
            full.append([(item, start, capacity)])
            start += capacity
        if start < size:
            rests.append((item, start, size - start))
    total = sum(length for _, _, length in rests)
    if not total:
        return full
    windows, surplus = [], []
    for members in balanced([length for _, _, length in rests], -(-total // capacity)):
        window, room = [], capacity
        for item, start, length in (rests[m] for m in members):
            taken = min(length, room)
            if taken:
                window.append((item, start, taken))
            if taken < length:
                surplus.append((item, start + taken, length - taken))
            room -= taken
        windows.append((window, room))
    for window, room in windows:
        while room and surplus:
            item, start, length = surplus.pop()
            taken = min(length, room)
            window.append((item, start, taken))
            if taken < length:
                surplus.append((item, start + taken, length - taken))
            room -= taken
    return full + [window for window, _ in windows if window]


PACKED = pa.schema(
    [
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
        ("token_ids", pa.binary()),
    ]
)


def pack_documents(
    docs: DataFrame,
    ranks_file: str,
    end_token: int = 1,
    window: int = WINDOW,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise every document and pack all tokens into windows of ``window`` tokens.

    Each task streams its documents in groups that fill exactly 64 windows, so nothing is
    shuffled, a document of any length fits and only a task's last window can stay partly
    empty.  Within a group the windows are balanced by Karmarkar-Karp differencing.

    ``ranks_file`` is a BPE rank file on every executor, beside the tokenizer's JSON file of the
    same name.  Added tokens that a text spells out get their own ids.  ``end_token`` follows each document;
    null texts count as empty and consist of it alone.  Returns one row per piece: ``id_col``,
    ``start`` and ``length`` in the document, ``doc_tokens`` of the whole document,
    ``sequence_id``, ``offset`` in it, and ``token_ids`` (little-endian 32-bit).  Repeated rows
    are packed as often as they occur; a null id stays null.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), part())
    id_type = pa_type(rows)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(os.path.expandvars(ranks_file))
        end = np.array([end_token], "<u4").tobytes()
        group, space, next_id = [], WINDOWS_PER_GROUP * window, None

        def emit(group, next_id):
            columns = [[] for _ in range(7)]
            for sequence in fill_windows([len(ids) // 4 for _, _, _, ids in group], window):
                offset = 0
                for item, start, length in sequence:
                    doc, before, tokens, ids = group[item]
                    piece = ids[4 * start : 4 * (start + length)]
                    for column, value in zip(
                        columns, (doc, before + start, length, tokens, next_id, offset, piece), strict=True
                    ):
                        column.append(value)
                    offset += length
                next_id += 1
            arrays = [pa.array(columns[0], id_type)]
            arrays += [pa.array(c, f.type) for c, f in zip(columns[1:], PACKED, strict=True)]
            return pa.RecordBatch.from_arrays(arrays, ["id", *PACKED.names]), next_id

        for batch in in_parts(batches):
            docs, texts, parts = (column.to_pylist() for column in batch.columns)
            if next_id is None:
                next_id = parts[0] << 40
            for doc, ids in zip(docs, tokenizer.encode(texts), strict=True):
                ids += end
                tokens, begin = len(ids) // 4, 0
                while begin < tokens:
                    taken = min(space, tokens - begin)
                    group.append((doc, begin, tokens, ids[4 * begin : 4 * (begin + taken)]))
                    begin, space = begin + taken, space - taken
                    if not space:
                        packed, next_id = emit(group, next_id)
                        yield packed
                        group, space = [], WINDOWS_PER_GROUP * window
        if group:
            yield emit(group, next_id)[0]

    schema = "id " + rows.schema["id"].dataType.simpleString() + (
        ", start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"
    )
    return rows.mapInArrow(pack, schema).withColumnRenamed("id", id_col)


def part():
    """Number of the task's partition: sequence ids start from it, so no two tasks share one."""
    return F.spark_partition_id().cast("long").alias("part")


def pa_type(rows: DataFrame) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(rows.schema["id"].dataType)
