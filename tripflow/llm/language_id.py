"""Language identification with hyperdimensional n-gram profiles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.common import class_sample

DIMENSIONS = 512
ORDER = 3
TRAIN_PER_LANGUAGE = 3000
UNKNOWN = "und"


class Profiler:
    """Turns texts into bundles of n-gram vectors.

    Every letter has a random vector of +1 and -1, drawn from its code point.  An n-gram is
    the product of its letters' vectors, each rotated by its place; a text is the sum over
    its n-grams.  Word edges count as a letter; other characters only separate words.
    """

    limit = 20_000

    def __init__(self, dimensions: int = DIMENSIONS, order: int = ORDER):
        self.dimensions, self.order = dimensions, order
        self.letters: dict[int, np.ndarray] = {}
        self.rows: dict[int, int] = {}
        self.vectors = np.empty((self.limit, dimensions), np.float32)
        self.is_letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)

    def letter(self, code: int) -> np.ndarray:
        if code not in self.letters:
            signs = np.random.default_rng(code).integers(0, 2, self.dimensions, np.int8)
            self.letters[code] = 2 * signs - 1
        return self.letters[code]

    def row(self, gram: int) -> int:
        """Row of the n-gram's vector; ``gram`` holds its code points, 21 bits each."""
        if gram not in self.rows:
            vector = np.ones(self.dimensions, np.int8)
            for place in range(self.order):
                vector = vector * np.roll(self.letter(gram >> (21 * place) & 0x1FFFFF), place)
            self.vectors[len(self.rows)] = vector
            self.rows[gram] = len(self.rows)
        return self.rows[gram]

    def profile(self, text: str | None) -> np.ndarray | None:
        """Unit vector of the text, or None if it has no letter."""
        codes = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "replace"), np.uint32)
        letters = self.is_letter[codes]
        if not letters.any():
            return None
        # One edge mark between words, whatever stands between them.
        codes = np.where(letters, codes, 0)[np.insert(letters[1:] | letters[:-1], 0, True)].astype(np.int64)
        total = np.zeros(self.dimensions, np.float32)
        grams = codes[: len(codes) - self.order + 1].copy()
        for place in range(1, self.order):
            grams |= codes[place : len(codes) - self.order + 1 + place] << (21 * place)
        found, counts = np.unique(grams, return_counts=True)
        for begin in range(0, len(found), self.limit // 2):
            part = found[begin : begin + self.limit // 2].tolist()
            if len(self.rows) + len(part) > self.limit:
                self.rows.clear()
            rows = np.fromiter(map(self.row, part), np.int64, len(part))
            weights = counts[begin : begin + self.limit // 2].astype(np.float32)
            total += weights @ self.vectors[rows]
        size = np.linalg.norm(total)
        return total / size if size else None


def learn_prototypes(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """One unit vector per language: the bundle of its documents' profiles.

    Tasks send one partial sum per language, so the result's size depends on the number of
    languages alone.  Rows without language or letters teach nothing.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiler, totals = Profiler(), {}
        for batch in batches:
            for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist(), strict=True):
                vector = profiler.profile(text)
                if vector is not None:
                    totals[lang] = totals.get(lang, 0) + vector.astype(np.float64)
        rows = {"lang": list(totals), "total": [total.tolist() for total in totals.values()]}
        yield pa.RecordBatch.from_pydict(rows, pa.schema([("lang", pa.string()), ("total", pa.list_(pa.float64()))]))

    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    merged: dict[str, np.ndarray] = {}
    for row in rows.where("lang is not null").mapInArrow(sums, "lang string, total array<double>").collect():
        merged[row.lang] = merged.get(row.lang, 0) + np.array(row.total)
    return {lang: total / np.linalg.norm(total) for lang, total in sorted(merged.items())}


def identify_language(
    docs: DataFrame, prototypes: dict[str, np.ndarray], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Language of every text: the prototype with the highest cosine.

    Returns ``id_col``, ``lang_pred`` and ``score`` (the cosine, 0 to 1), one row per input
    row.  Null texts and texts without a letter get ``und`` and 0; so does every text when
    there is no prototype.  Of equally close languages the first by name wins.
    """
    names = list(prototypes)
    matrix = np.array([prototypes[name] for name in names])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiler = Profiler()
        for batch in batches:
            langs, scores = [], []
            for text in batch.column(1):
                vector = profiler.profile(text.as_py()) if names else None
                if vector is None:
                    langs.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                cosines = matrix @ vector
                best = int(cosines.argmax())
                langs.append(names[best])
                scores.append(float(min(1.0, max(0.0, cosines[best]))))
            columns = [batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double"
    return rows.mapInArrow(predict, schema).withColumnRenamed("id", id_col)


def training_documents(docs: DataFrame, id_col: str = "doc_id", per_language: int = TRAIN_PER_LANGUAGE) -> DataFrame:
    """At most about ``per_language`` documents of each language to learn from."""
    return class_sample(docs, "lang", F.col(id_col), per_language)
