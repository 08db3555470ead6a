"""Remove passages that an earlier document already has.

Windows of 50 words that follow each other mostly have the same smallest ten-word hash, their
anchor.  They are handled together as one passage of about 70 words, so a text gives one small
row for about 20 windows.  Passages whose anchor no other document has are set aside first.  Only
where an anchor stands in different passages are their single windows compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tripflow.llm.common import FILTER_BITS, in_parts, stored, unused_names, with_membership
from tripflow.llm.words import (
    FACTOR,
    SECOND_FACTOR,
    scrambled,
    sequence_hashes,
    sliding_min,
    word_hashes,
)

WINDOW = 50
# A window is known by the smallest hash among its runs of this many words.
ANCHOR = 10


def anchors(values: np.ndarray, window: int) -> np.ndarray:
    """For every window the smallest anchor hash in it: equal windows have equal anchors."""
    size = min(ANCHOR, window)
    return sliding_min(scrambled(sequence_hashes(values, size)), window - size + 1)


RUNS = {"row": np.int64, "check": np.int64, "id": np.int64, "place": np.int32, "count": np.int32}
PASSAGES = RUNS | {"anchor": np.int64, "low": np.int64, "high": np.int64}
WINDOWS = RUNS | {"low": np.int64, "high": np.int64}


def ddl(columns: dict[str, type]) -> str:
    return ", ".join(f"{name} {'long' if kind is np.int64 else 'int'}" for name, kind in columns.items())


def as_batches(found: Iterator[tuple], columns: dict[str, type]) -> Iterator[pa.RecordBatch]:
    """Join the arrays found in one text after another; single numbers hold for all their rows."""
    parts, size = [], 0

    def batch() -> pa.RecordBatch:
        arrays = [np.concatenate(column).astype(kind) for column, kind in zip(zip(*parts, strict=True), columns.values(), strict=True)]
        return pa.RecordBatch.from_arrays(list(map(pa.array, arrays)), list(columns))

    for values in found:
        length = max(map(np.size, values))
        parts.append([value if np.ndim(value) else np.full(length, value) for value in values])
        size += length
        if size > 50_000:
            yield batch()
            parts, size = [], 0
    if parts:
        yield batch()


def window_hashes(values: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Two independent hashes of every window."""
    return tuple(scrambled(sequence_hashes(values, window, factor)) for factor in (FACTOR, SECOND_FACTOR))


def all_passages(rows: DataFrame, window: int) -> DataFrame:
    """Runs of windows with one anchor, of every text.

    ``low`` and ``high`` identify a passage's words: its first and last window cover all of them.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for row, check, doc, text in zip(*batch.columns, strict=True):
                values = word_hashes(text.as_py().encode("utf-8", "replace").split())
                if len(values) < window:
                    continue
                anchor = anchors(values, window)
                begins = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
                lengths = np.diff(np.append(begins, len(anchor)))
                # Periodic texts have long runs; cut them so that two windows cover each part.
                parts = -(-lengths // window)
                nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
                begins = np.repeat(begins, parts) + window * nth
                lengths = np.minimum(np.repeat(lengths, parts) - window * nth, window)
                low, high = window_hashes(values, window)
                ends, size = begins + lengths - 1, lengths.astype(np.uint64)
                low = scrambled(low[begins] * np.uint64(FACTOR) + low[ends] * np.uint64(SECOND_FACTOR) + size)
                high = scrambled(high[begins] * np.uint64(SECOND_FACTOR) + high[ends] * np.uint64(FACTOR) + size)
                found = (anchor[begins].view(np.int64), low.view(np.int64), high.view(np.int64))
                yield row.as_py(), check.as_py(), doc.as_py(), begins, lengths, *found

    return rows.mapInArrow(lambda batches: as_batches(find(batches), PASSAGES), ddl(PASSAGES))


def suspected_passages(rows: DataFrame, window: int, width_bits: int) -> DataFrame:
    """Passages whose anchor stands in documents with different ids, and few others.

    Anchors are counted exactly, so how many passages pass depends on how many are repeated, not on
    how much text there is.
    """
    found = stored(all_passages(rows, window), "passages")
    ids = found.groupBy("anchor").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    repeated = ids.where("first < last").select("anchor")
    flagged = with_membership(found, F.col("anchor"), repeated, "suspected", slots=1 << width_bits)
    return flagged.where("suspected").select(*PASSAGES)


def single_windows(rows: DataFrame, runs: DataFrame, window: int) -> DataFrame:
    """Every window of the given ``runs``, with its hashes; only texts that have any are moved."""
    key = ["row", "check"]
    runs = stored(runs.groupBy(*key).agg(F.collect_list(F.struct("place", "count")).alias("runs")), "runs-by-text")
    texts = with_membership(rows, F.col("row"), runs.select("row"), "wanted").where("wanted").join(runs, key)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for row, check, doc, text, runs in zip(*batch.columns, strict=True):
                low, high = window_hashes(word_hashes(text.as_py().encode("utf-8", "replace").split()), window)
                runs = runs.values
                begins, lengths = runs.field("place").to_numpy(), runs.field("count").to_numpy()
                places = np.repeat(begins - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
                yield row.as_py(), check.as_py(), doc.as_py(), places, 1, low[places].view(np.int64), high[places].view(np.int64)

    texts = texts.select(*key, "id", "text", "runs")
    return texts.mapInArrow(lambda batches: as_batches(find(batches), WINDOWS), ddl(WINDOWS))


def repeated_windows(rows: DataFrame, window: int, width_bits: int) -> DataFrame:
    """Runs of windows (``row``, ``check``, ``place``, ``count``) that also start in a document with a smaller id."""
    rows = rows.where("id is not null").select("row", "check", F.col("id").cast("long").alias("id"), "text")
    words = ["low", "high"]
    found = stored(suspected_passages(rows, window, width_bits), "suspected-passages")
    passages = found.groupBy(*words).agg(
        F.first("anchor").alias("anchor"), F.min("id").alias("first"), F.max("id").alias("last")
    )
    passages = stored(passages, "distinct-passages")
    # An anchor in different passages: some of their windows may still be equal.
    anchor = passages.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("first").alias("first"), F.max("last").alias("last"))
    mixed = with_membership(passages, F.col("anchor"), anchor.where("n > 1 and first < last").select("anchor"), "mixed")
    wanted = mixed.where("mixed or first < last").select(*words, "first", "mixed")
    found = stored(found.join(wanted, words), "shared-passages")
    # A passage's first document is the first to have any of its windows, or has them from another passage.
    windows = stored(single_windows(rows, found.where("mixed and id = first"), window), "windows")
    first = windows.groupBy(*words).agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    hits = windows.join(first.drop("last"), words).unionByName(found.select(*windows.columns, "first"))
    return hits.where("id > first").select("row", "check", "place", "count")


def drop_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = WINDOW,
    width_bits: int = FILTER_BITS,
    keep_layout: bool = False,
) -> DataFrame:
    """``docs`` with every word removed that lies in a passage an earlier document has.

    A passage is ``window`` consecutive words; earlier means a smaller integer id.  All
    passages are judged on the texts as given.  Small rows of hashes are compared, never texts, and
    passages are grouped exactly (by 128-bit hashes) only where a part of them stands in several
    documents.  Those are singled out by a filter of ``2**width_bits`` bits, whose size changes
    no result.

    Returns all columns of ``docs`` with ``text_col`` as the kept words joined by one space,
    plus ``n_words`` and ``n_removed``; columns of those names are replaced.  Null texts have
    no words and become empty.  With ``keep_layout`` texts that lose nothing stay as they are, white
    space and nulls included.  Texts without an id lose nothing and take nothing away, and
    rows with the same id take nothing from each other.
    """
    columns = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    text = F.coalesce(F.col(text_col), F.lit(""))
    identity = {"row": F.xxhash64(F.col(id_col), text), "check": F.xxhash64(text, F.col(id_col))}
    rows = docs.select(*[value.alias(name) for name, value in identity.items()], F.col(id_col).alias("id"), text.alias("text"))
    hits = repeated_windows(rows, window, width_bits).groupBy(*identity)
    row, check, places, suspect = unused_names(docs, 4)
    hits = stored(hits.agg(F.collect_list(F.struct("place", "count")).alias("places")), "repeated-places").toDF(row, check, places)
    whole = docs.select(*columns).withColumn(row, identity["row"]).withColumn(check, identity["check"])
    split = with_membership(whole, F.col(row), hits.select(row), suspect)
    affected = split.where(suspect).join(hits, [row, check], "left").select(*columns, places)
    others = split.where(f"not {suspect}").select(*columns).withColumn(places, F.lit(None).cast(hits.schema[places].dataType))
    place = columns.index(text_col)

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            texts, totals, removed = [], [], []
            for text, places in zip(batch.column(place), batch.column(len(columns)), strict=True):
                words = (text.as_py() or "").encode("utf-8", "replace").split()
                gone = 0
                if places.is_valid:
                    edges = np.zeros(len(words) + 1, np.int64)
                    starts, counts = (places.values.field(name).to_numpy() for name in ("place", "count"))
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + counts + window - 1, -1)
                    kept = np.cumsum(edges)[:-1] == 0
                    gone = len(words) - int(kept.sum())
                    words = [words[i] for i in np.flatnonzero(kept)]
                texts.append(text.as_py() if keep_layout and not gone else b" ".join(words).decode("utf-8"))
                totals.append(len(words) + gone)
                removed.append(gone)
            own = list(batch.columns[: len(columns)])
            own[place] = pa.array(texts, own[place].type)
            yield pa.RecordBatch.from_arrays(
                [*own, pa.array(totals, pa.int64()), pa.array(removed, pa.int64())], [*columns, "n_words", "n_removed"]
            )

    fields = [*docs.select(*columns).schema.fields, StructField("n_words", LongType()), StructField("n_removed", LongType())]
    return others.unionByName(affected).mapInArrow(strip, StructType(fields))
