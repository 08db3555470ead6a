"""Quality classifier: a linear support vector machine on naive Bayes features."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tripflow.llm.common import class_sample

SLOTS = 1 << 16
TRAIN_PER_CLASS = 4000
ACCEPT = 0.7
DOUBLED_SHARES = (0, 0.02, 0.1, 0.3)


def present_grams(text: str | None) -> np.ndarray:
    """Slots of the n-grams that the text contains, whatever their number.

    These are the byte 1-, 2- and 3-grams, case and marks included, and the pair of a word
    with itself, by how large a share of the word pairs it makes up.
    """
    raw = (text or "").encode("utf-8", "replace")
    data = np.frombuffer(raw, np.uint8).astype(np.uint32)
    seen = np.zeros(SLOTS, bool)
    seen[data] = True
    pairs = data[:-1] << np.uint32(8) | data[1:]
    seen[slot(pairs + np.uint32(1 << 24))] = True
    seen[slot(pairs[:-1] << np.uint32(8) | data[2:])] = True
    words = raw.split()
    doubled = sum(map(eq, words, words[1:]))
    # Bytes 248 to 255 never occur in UTF-8, so their slots are free.
    seen[248 : 248 + sum(doubled > share * len(words) for share in DOUBLED_SHARES)] = True
    return np.flatnonzero(seen)


def slot(codes: np.ndarray) -> np.ndarray:
    """Slots above the 256 single bytes."""
    return 256 + (codes * np.uint32(2654435761) >> np.uint32(8)) % np.uint32(SLOTS - 256)


@dataclass(frozen=True)
class QualityModel:
    """Weight per n-gram slot, and the line that turns margins into probabilities."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def score(self, text: str | None) -> float:
        grams = present_grams(text)
        margin = (self.weights[grams].sum() / np.sqrt(max(1, len(grams))) + self.bias) * self.slope + self.offset
        return float(1 / (1 + np.exp(-np.clip(margin, -500, 500))))


def fit(
    texts: list[np.ndarray], labels: np.ndarray, good_share: float = 0.5, cost: float = 1.0, passes: int = 20
) -> QualityModel:
    """Fit on the present grams of each text and labels 0 and 1.

    Indicators are scaled by the log ratio of the classes' document counts.  Dual coordinate
    descent then minimises the hinge loss, with classes weighted equally.  ``good_share`` is
    the share of label 1 among all labelled documents; probabilities refer to it.
    """
    good = labels == 1
    counts = [np.ones(SLOTS), np.ones(SLOTS)]
    for grams, label in zip(texts, good, strict=True):
        counts[int(label)][grams] += 1
    ratio = np.log(counts[1] / (good.sum() + 2)) - np.log(counts[0] / ((~good).sum() + 2))
    rows = [ratio[grams] / np.sqrt(max(1, len(grams))) for grams in texts]
    signs = np.where(good, 1.0, -1.0)
    upper = np.where(good, cost * len(labels) / (2 * max(1, good.sum())), cost * len(labels) / (2 * max(1, (~good).sum())))
    squares = np.array([row @ row + 1 for row in rows])
    alpha, weights, bias = np.zeros(len(rows)), np.zeros(SLOTS), 0.0
    random = np.random.default_rng(0)
    for _ in range(passes):
        moved = 0.0
        for i in random.permutation(len(rows)):
            gradient = signs[i] * (weights[texts[i]] @ rows[i] + bias) - 1
            new = min(max(alpha[i] - gradient / squares[i], 0.0), upper[i])
            if new != alpha[i]:
                step = (new - alpha[i]) * signs[i]
                weights[texts[i]] += step * rows[i]
                bias += step
                moved = max(moved, abs(new - alpha[i]))
                alpha[i] = new
        if moved < 1e-3:
            break
    margins = np.array([weights[grams] @ row + bias for grams, row in zip(texts, rows, strict=True)])
    slope, offset = calibrated(margins, good, good_share)
    return QualityModel(weights * ratio, bias, slope, offset)


def calibrated(margins: np.ndarray, good: np.ndarray, good_share: float) -> tuple[float, float]:
    """Slope and offset of a logistic curve through the margins, by Newton steps.

    Targets are drawn in a little from 0 and 1, so that separable classes stay finite.
    """
    weight = np.where(good, good_share / max(1, good.sum()), (1 - good_share) / max(1, (~good).sum()))
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    columns = np.column_stack([margins, np.ones(len(margins))])
    line = np.array([1.0, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(columns @ line, -30, 30)))
        gradient = columns.T @ (weight * (chance - target)) + 1e-4 * line
        curvature = (columns * (weight * chance * (1 - chance))[:, None]).T @ columns + 1e-4 * np.eye(2)
        line -= np.clip(np.linalg.solve(curvature, gradient), -5, 5)
    return float(max(line[0], 0.0)), float(line[1])


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    per_class: int = TRAIN_PER_CLASS,
) -> QualityModel:
    """Learn from at most about ``per_class`` documents of each class.

    ``labels`` has ``id_col`` and ``label_col`` (1 good, 0 bad, null unused).  If a class has
    no document, every text scores as the other class: 1 or 0, and 0.5 without any label.
    """
    counts = {row[0]: row[1] for row in labels.where(f"{label_col} in (0, 1)").groupBy(label_col).count().collect()}
    if len(counts) < 2:
        return constant_model(float(next(iter(counts), 0.5)))
    picked = class_sample(labels.select(id_col, label_col), label_col, F.col(id_col), per_class)
    picked = picked.groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).alias("_label"))
    # Two rows' worth of numbers for each sampled label: bounded by ``per_class``.
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(picked), "_id")

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [present_grams(text.as_py()).astype("<u4").tobytes() for text in batch["_text"]]
            yield pa.RecordBatch.from_arrays([batch["_label"].cast(pa.int32()), pa.array(found, pa.binary())], ["label", "grams"])

    sample = rows.select("_label", "_text").mapInArrow(grams, "label int, grams binary").toArrow()
    known = np.array(sample["label"].to_pylist(), int)
    texts = [np.frombuffer(row.as_py(), "<u4") for row in sample["grams"]]
    if len(set(known.tolist())) < 2:
        return constant_model(float(known[0]) if len(known) else 0.5)
    # The fit must not depend on the order in which tasks finished.
    order = sorted(range(len(texts)), key=lambda i: (known[i], texts[i].tobytes()))
    return fit([texts[i] for i in order], known[order], counts[1] / (counts[0] + counts[1]))


def constant_model(share: float) -> QualityModel:
    """A model that gives every text the same score."""
    return QualityModel(np.zeros(SLOTS), 0.0, 0.0, float(np.log((share + 1e-9) / (1 - share + 1e-9))))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` plus ``quality_score`` (0 to 1) and ``accepted``.

    Texts of any length are scored whole; null and empty texts get the score of a text
    without n-grams.  A column of ``docs`` with one of the two names is replaced.
    """
    columns = [c for c in docs.columns if c not in ("quality_score", "accepted")]
    rows = docs.select(*columns)
    place = columns.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([model.score(text.as_py()) for text in batch.column(place)], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*columns, "quality_score"])

    schema = StructType([*rows.schema.fields, StructField("quality_score", DoubleType())])
    return rows.mapInArrow(score, schema).withColumn("accepted", F.col("quality_score") >= ACCEPT)
