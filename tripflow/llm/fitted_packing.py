"""Pack whole documents into few sequences: linear grouping, then best fit.

How a document packs depends on its length alone, and a sequence has few lengths.  So the
packing is planned once for all documents, on the number of pieces of each length: a table
of at most 2,048 rows.  The plan hands out the pieces of each length by number, and every
piece finds its place by its own number.

The plan first sorts long pieces into groups of equal size and takes each for as long as the
longest of its group.  For these few lengths it finds the best mix of ways to fill a sequence.
The actual pieces then take the places, and best fit puts the others, mostly short ones, into
what room is left.
"""

from __future__ import annotations

import codecs
import os
import string
from array import array
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.common import in_parts, stored

WINDOW = 2048
GROUPS = 128
# Pieces of at least this share of a sequence count as long.
LONG = 1 / 4


class WordTokenizer:
    """Token ids of texts under a tokenizer that never joins words across white space.

    Ids come as little-endian 32-bit bytes.  Words met lately are looked up: at least the last
    ``limit`` different ones, at most twice as many and those of one text.
    The tokenizer must put text in lower case and keep letters apart from other characters:
    plain words then go straight to its model, which takes a fifth of the time.
    """

    limit = 450_000

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.known = KnownWords(self.learn, {})

    def encode(self, text: str) -> bytes:
        if len(self.known) > self.limit:
            self.known = KnownWords(self.learn, dict(self.known))
        data = text.encode()
        # Lower case changes no ids, except in markers like <|endoftext|> and before combining marks (first byte CC or CD).
        if b"<|" not in data and b"\xcc" not in data and b"\xcd" not in data:
            data = data.lower()
        # Bytes split at ASCII white space alone, which no tokenizer rule takes for anything else.
        return b"".join(map(self.known.__getitem__, data.split()))

    def learn(self, word: bytes) -> bytes:
        stem = word.rstrip(MARKS)
        plain = stem.lower() if stem.isalpha() else plain_letters(stem)
        if not plain:
            return packed(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids)
        if plain == word:
            letters, _ = codecs.charmap_decode(word, "strict", BYTE_LETTERS)
            return packed([token.id for token in self.model.tokenize(letters)])
        marks = word[len(stem) :]
        return self.known[plain] + self.known[marks] if marks else self.known[plain]


class KnownWords(dict):
    """Token ids by word; a missing word is taken from ``earlier`` ones or learned."""

    def __init__(self, learn: Callable[[bytes], bytes], earlier: dict[bytes, bytes]):
        super().__init__()
        self.learn, self.earlier = learn, earlier

    def __missing__(self, word: bytes) -> bytes:
        ids = self.earlier.get(word)
        if ids is None:
            ids = self.learn(word)
        self[word] = ids
        return ids


@cache
def word_tokenizer(tokenizer_file: str) -> WordTokenizer:
    """One tokenizer per Python worker, so that a task knows the words of those before it."""
    return WordTokenizer(tokenizer_file)


def plain_letters(word: bytes) -> bytes:
    """The word in lower case if it has letters alone, of alphabets without special rules; else nothing."""
    text = word.decode().lower()
    return text.encode() if text.isalpha() and max(text) < "\u0370" else b""


def packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


MARKS = string.punctuation.encode()
# Byte-level models write a byte without a printable Latin-1 character as one from U+0100 on, in order.
UNPRINTABLE = [*range(33), *range(127, 161), 173]
BYTE_LETTERS = "".join(chr(256 + UNPRINTABLE.index(byte) if byte in UNPRINTABLE else byte) for byte in range(256))

PIECES = pa.schema(
    [
        ("piece", pa.int32()),
        ("start", pa.int64()),
        ("length", pa.int32()),
        ("token_ids", pa.binary()),
        ("task", pa.int64()),
        ("nth", pa.int64()),
    ]
)


def cut_documents(docs: DataFrame, tokenizer_file: str, end_token: int, window: int) -> DataFrame:
    """Tokenised documents in pieces of at most ``window`` tokens.

    ``nth`` numbers the pieces of one ``length`` that one ``task`` has cut.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = word_tokenizer(os.path.expandvars(tokenizer_file))
        end = np.array([end_token], "<u4").tobytes()
        seen = [0] * (window + 1)
        for batch in in_parts(batches):
            keys, columns, size = [], [[] for _ in PIECES], 0
            for row, (text, task) in enumerate(zip(batch.column(1), batch.column(2), strict=True)):
                ids = tokenizer.encode(text.as_py()) + end
                for piece, begin in enumerate(range(0, len(ids), 4 * window)):
                    part = ids[begin : begin + 4 * window]
                    length = len(part) // 4
                    keys.append(row)
                    for column, value in zip(columns, (piece, begin // 4, length, part, task.as_py(), seen[length]), strict=True):
                        column.append(value)
                    seen[length] += 1
                size += len(ids)
                if size > 1 << 24:
                    yield as_batch(batch.column(0).take(pa.array(keys)), columns)
                    keys, columns, size = [], [[] for _ in PIECES], 0
            if keys:
                yield as_batch(batch.column(0).take(pa.array(keys)), columns)

    def as_batch(ids: pa.Array, columns: list[list]) -> pa.RecordBatch:
        arrays = [pa.array(column, field.type) for column, field in zip(columns, PIECES, strict=True)]
        return pa.RecordBatch.from_arrays([ids, *arrays], ["id", *PIECES.names])

    fields = "piece int, start long, length int, token_ids binary, task long, nth long"
    return docs.mapInArrow(cut, f"id {docs.schema['id'].dataType.simpleString()}, {fields}")


def best_fillings(sizes: list[int], demand: list[int], capacity: int) -> list[tuple[list[int], int]]:
    """Ways to fill a sequence and how often to use each, for few ``sizes``.

    Solves the linear program of fewest sequences by column generation: a filling enters as
    long as it is worth more than one sequence at the current prices.  Counts are rounded down, so
    a few pieces stay over.
    """
    count = len(sizes)
    basis = np.diag([float(capacity // size) for size in sizes])
    times = np.array(demand, float) / np.diag(basis)
    for _ in range(50 * count):
        prices = np.linalg.solve(basis.T, np.ones(count))
        filling, worth = dearest_filling(sizes, prices, capacity)
        if worth <= 1 + 1e-7:
            break
        change = np.linalg.solve(basis, filling)
        ratios = np.full(count, np.inf)
        np.divide(times, change, out=ratios, where=change > 1e-9)
        leaving = int(ratios.argmin())
        step = ratios[leaving]
        times = np.maximum(times - step * change, 0)
        times[leaving], basis[:, leaving] = step, filling
    return [(basis[:, i].round().astype(int).tolist(), int(times[i] + 1e-6)) for i in range(count)]


def dearest_filling(sizes: list[int], prices: np.ndarray, capacity: int) -> tuple[np.ndarray, float]:
    """Pieces of the highest total price that fit into ``capacity`` (a knapsack of few pieces)."""
    best, added = np.zeros(capacity + 1), []
    for _ in range(capacity // min(sizes)):
        better, choice = best.copy(), np.full(capacity + 1, -1)
        for item, (size, price) in enumerate(zip(sizes, prices, strict=True)):
            found = best[: capacity + 1 - size] + price
            wins = found > better[size:] + 1e-12
            better[size:][wins], choice[size:][wins] = found[wins], item
        best = better
        added.append(choice)
    filling, room = np.zeros(len(sizes)), capacity
    for choice in reversed(added):
        if choice[room] >= 0:
            filling[choice[room]] += 1
            room -= sizes[choice[room]]
    return filling, float(best[capacity])


class Plan:
    """Places for pieces of each length, as runs.

    A run puts ``number`` pieces of one ``length``, from the ``first`` on, into sequences from
    ``sequence`` on: ``each`` of them side by side in a sequence, beginning at ``offset``.
    """

    def __init__(self, counts: dict[int, int], window: int = WINDOW):
        self.window, self.sequences = window, 0
        self.left = dict(counts)
        self.given = dict.fromkeys(counts, 0)
        self.runs: list[tuple[int, int, int, int, int, int]] = []
        # Sequences by the room they have: first one and how many.
        self.open: list[list[tuple[int, int]]] = [[] for _ in range(window + 1)]
        self.fill_by_group()
        for length in sorted(self.left, reverse=True):
            self.best_fit(length)

    def take(self, length: int, number: int, sequence: int, each: int, offset: int) -> None:
        self.runs.append((length, self.given[length], number, sequence, each, offset))
        self.given[length] += number
        self.left[length] -= number

    def fill_by_group(self) -> None:
        """Give long pieces the places of the best fillings for their groups' rounded lengths."""
        lengths = [n for n in sorted(self.left, reverse=True) if self.window * LONG <= n < self.window]
        total = sum(self.left[n] for n in lengths)
        groups: list[list[list[int]]] = []
        size = -(-total // GROUPS)
        room = 0
        for length in lengths:
            rest = self.left[length]
            while rest:
                if not room:
                    groups.append([])
                    room = size
                taken = min(rest, room)
                groups[-1].append([length, taken])
                rest, room = rest - taken, room - taken
        if not groups:
            return
        rounded = [group[0][0] for group in groups]
        # Groups within one length have the same rounded length and are one size to the fillings.
        sizes = sorted(set(rounded), reverse=True)
        supply = [[part for group, top in zip(groups, rounded, strict=True) if top == n for part in group] for n in sizes]
        demand = [sum(number for _, number in parts) for parts in supply]
        for filling, times in best_fillings(sizes, demand, self.window):
            if times:
                slots = [self.withdrawn(supply[item], times) for item, copies in enumerate(filling) for _ in range(copies)]
                self.substitute(slots, times)

    @staticmethod
    def withdrawn(parts: list[list[int]], number: int) -> list[tuple[int, int]]:
        """The next ``number`` pieces of a group, as (length, how many), longest first."""
        found = []
        while number:
            length, held = parts[0]
            taken = min(held, number)
            found.append((length, taken))
            number -= taken
            parts[0][1] -= taken
            if not parts[0][1]:
                parts.pop(0)
        return found

    def substitute(self, slots: list[list[tuple[int, int]]], times: int) -> None:
        """Put actual pieces into ``times`` sequences, one from each slot; the rest of each stays open."""
        ends = [np.cumsum([number for _, number in slot]) for slot in slots]
        begin = 0
        for end in sorted({int(end) for slot in ends for end in slot}):
            offset = 0
            for slot, bounds in zip(slots, ends, strict=True):
                length = slot[int(np.searchsorted(bounds, begin, "right"))][0]
                self.take(length, end - begin, self.sequences + begin, 1, offset)
                offset += length
            self.open[self.window - offset].append((self.sequences + begin, end - begin))
            begin = end
        self.sequences += times

    def best_fit(self, length: int) -> None:
        """Put all pieces left of a length into the fullest sequences that have room for them."""
        room = length
        while self.left[length]:
            while room <= self.window and not self.open[room]:
                room += 1
            if room > self.window:
                fresh = -(-self.left[length] // (self.window // length))
                self.open[self.window].append((self.sequences, fresh))
                self.sequences += fresh
                room = self.window
            sequence, number = self.open[room].pop()
            each = min(room // length, self.left[length])
            filled = min(number, self.left[length] // each)
            self.take(length, filled * each, sequence, each, self.window - room)
            self.open[room - each * length].append((sequence, filled))
            if filled < number:
                self.open[room].append((sequence + filled, number - filled))


def pack_whole_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_token: int = 0,
    window: int = WINDOW,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise every document and pack them into few sequences of at most ``window`` tokens.

    Only documents longer than a sequence are cut, into full sequences and a rest.
    ``tokenizer_file`` is a tokenizer's JSON file on every executor; it must not join words
    across white space.  ``end_token`` follows each document; null texts count as empty.

    Returns one row per piece: ``id_col``, ``piece`` and ``start`` in the document, ``length``,
    ``sequence_id``, ``offset`` in it, and ``token_ids`` (little-endian 32-bit).  Repeated rows are
    packed as often as they occur, a null id stays null, an empty table gives no rows.
    """
    rows = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.spark_partition_id().cast("long").alias("task")
    )
    pieces = stored(cut_documents(rows, tokenizer_file, end_token, window), "pieces")
    full = F.struct((-1 - F.col("task") * (1 << 40) - F.col("nth")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    full = pieces.where(F.col("length") == window).withColumn("place", full)
    pieces = pieces.where(F.col("length") < window)
    counts = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("number"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "task", F.coalesce(F.sum("number").over(earlier), F.lit(0)).alias("before"))
    # Full pieces are sequences of their own and need no place.  Of the others there is one row per length.
    totals = {row.length: row.number for row in counts.groupBy("length").agg(F.sum("number").alias("number")).collect()}
    place = places(Plan(totals, window))
    placed = pieces.join(before, ["length", "task"]).withColumn("place", place("length", F.col("before") + F.col("nth")))
    return placed.select(*full.columns).unionByName(full).select(
        F.col("id").alias(id_col), "piece", "start", F.col("length").cast("long").alias("length"), "place.sequence_id", "place.offset", "token_ids"
    )


def places(plan: Plan):
    """Function from a piece's length and number to its place."""
    runs = np.array(sorted(plan.runs) or np.empty((0, 6)), np.int64)
    # Runs are sorted by length, then number; a length's runs begin where ``begins`` says.
    begins = np.searchsorted(runs[:, 0], np.arange(plan.window + 2))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        lengths, numbers = length.to_numpy(np.int64), number.to_numpy(np.int64)
        found = np.empty(len(lengths), np.int64)
        for one in np.unique(lengths):
            rows, (begin, end) = lengths == one, begins[one : one + 2]
            found[rows] = begin - 1 + np.searchsorted(runs[begin:end, 1], numbers[rows], "right")
        _, first, _, sequence, each, offset = runs[found].T
        nth = numbers - first
        return pd.DataFrame({"sequence_id": sequence + nth // each, "offset": offset + lengths * (nth % each)})

    return place
