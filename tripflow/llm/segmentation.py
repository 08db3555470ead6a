"""Sample distinct SentencePiece segmentations of each text without replacement."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise
from math import exp, log

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

SAMPLES = 2
# Pieces count as exp(-SHARPNESS * log(rank)); 1 is Zipf's law, more prefers common pieces.
SHARPNESS = 2.0
SPACE = "▁"
# Characters segmented together, unless one text has more: what a task holds depends on it.
CHARS_AT_ONCE = 1 << 21
# From here on, an edge's piece stands for a character that is spelled in bytes.
SPELLED = 1 << 24
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mixed(keys: np.ndarray) -> np.ndarray:
    """Random 64-bit values that depend on the keys alone (the finalizer of SplitMix64)."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def uniform(keys: np.ndarray) -> np.ndarray:
    """Random numbers above 0 and below 1."""
    return ((mixed(keys) >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0**-52


class WordNumbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        return number


class Vocabulary:
    """The model's pieces as a tree of characters, laid out so that many places are matched at once.

    The model file ranks its pieces, so their weights follow from the rank.
    """

    def __init__(self, pieces: dict[str, int]):
        nodes, steps = {"": 0}, {}
        for piece in pieces:
            for end in range(1, len(piece) + 1):
                if piece[:end] not in nodes:
                    nodes[piece[:end]] = len(nodes)
                    steps[nodes[piece[: end - 1]] << 21 | ord(piece[end - 1])] = nodes[piece[:end]]
        self.steps = np.array(sorted(steps))
        self.nodes = np.array([steps[step] for step in self.steps.tolist()])
        self.pieces = np.array([pieces.get(node, -1) for node in nodes])

    def matches(self, codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place, place after it and id of every piece that fits; ``ends`` has each place's word end.

        A character at which no piece begins is spelled in bytes.  Longer pieces come first.
        """
        place = np.arange(len(codes))
        after, node = place, np.zeros(len(codes), np.int64)
        fits, bare = [], np.ones(len(codes), bool)
        while len(place):
            wanted = node << 21 | codes[after]
            step = np.minimum(np.searchsorted(self.steps, wanted), len(self.steps) - 1)
            known = self.steps[step] == wanted
            place, after, node = place[known], after[known] + 1, self.nodes[step[known]]
            piece = self.pieces[node]
            whole = piece >= 0
            fits.append((place[whole], after[whole], piece[whole]))
            bare[place[whole]] = False
            inside = after < ends[place]
            place, after, node = place[inside], after[inside], node[inside]
        bare = np.flatnonzero(bare)
        fits.append((bare, bare + 1, SPELLED + codes[bare]))
        place, after, piece = (np.concatenate(column) for column in zip(*reversed(fits), strict=True))
        return place, after, piece


class Lattices:
    """All ways to cut each of many words into pieces, with the chance of every next piece.

    Places are numbered by their distance from the word's end, so that the chances of all
    words are summed up together.  The edges of a place lie side by side.
    """

    def __init__(self, words: list[str], vocabulary: Vocabulary):
        # A mark in the text itself is no space; it takes the place of the space, which no word has.
        words = [SPACE + word.replace(SPACE, " ") for word in words]
        codes = np.frombuffer("".join(words).encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.repeat(np.cumsum(lengths), lengths)
        distance = ends - np.arange(len(codes))
        self.end = len(codes)
        number = np.empty(self.end + 1, np.int64)
        number[np.argsort(distance, kind="stable")] = np.arange(self.end)
        place, after, piece = vocabulary.matches(codes, ends)
        onward = np.where(after == ends[place], self.end, number[after])
        order = np.argsort(number[place], kind="stable")
        place, self.onward, self.piece = number[place][order], onward[order], piece[order]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(place, minlength=self.end))])
        self.begin = number[np.cumsum(lengths) - lengths]

        weights = np.where(self.piece < SPELLED, -SHARPNESS * np.log(self.piece + 1.0), 0.0)
        total = np.zeros(self.end + 1)
        for low, high in pairwise(np.cumsum(np.bincount(distance, minlength=1)).tolist()):
            edges, starts = slice(self.first[low], self.first[high]), self.first[low:high] - self.first[low]
            scores = weights[edges] + total[self.onward[edges]]
            top = np.maximum.reduceat(scores, starts)
            shares = np.exp(scores - top[place[edges] - low])
            total[low:high] = top + np.log(np.add.reduceat(shares, starts))
        self.logs = (weights + total[self.onward]) - total[place]
        reached = np.cumsum(np.exp(self.logs))
        before = np.concatenate([[0.0], reached])[self.first[place]]
        # Chance of this edge and those before it at its place; the last one takes what is left.
        self.reached = reached - before
        self.reached[self.first[1:] - 1] = 1.0
        # Chance of the other edges at its place.  Beside a very likely edge it is their sum: 1
        # minus the edge's chance would lose it.
        chances = np.exp(self.logs)
        small = np.add.reduceat(np.where(chances > 0.5, 0.0, chances), self.first[:-1]) if self.end else chances
        self.others = np.where(chances > 0.5, small[place], 1.0 - chances)

    def draw(self, words: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Random segmentation of each word: all edges in order, their number, the log chance and that of all others."""
        active, place = np.arange(len(words)), self.begin[words]
        counts, logs, turns = np.zeros(len(words), np.int64), np.zeros(len(words)), []
        others = np.zeros(len(words))
        while len(active):
            keys = keys + GOLDEN
            # The longest piece is the likeliest, so few draws go on to the next edges.
            goal, edge = uniform(keys), self.first[place]
            further = np.flatnonzero(goal > self.reached[edge])
            while len(further):
                edge[further] += 1
                further = further[goal[further] > self.reached[edge[further]]]
            others[active] += np.exp(logs[active]) * self.others[edge]
            logs[active] += self.logs[edge]
            counts[active] += 1
            turns.append((active, edge))
            place = self.onward[edge]
            inside = place < self.end
            active, place, keys = active[inside], place[inside], keys[inside]
        starts = np.cumsum(counts) - counts
        edges = np.empty(counts.sum(), np.int64)
        for turn, (active, edge) in enumerate(turns):
            edges[starts[active] + turn] = edge
        return edges, counts, logs, others

    def beside(self, word: int, taken: list[np.ndarray]) -> tuple[list[dict[int, int]], list[np.ndarray]]:
        """The taken paths as a tree, and at each of its nodes the chance of every edge without them.

        The chances are sums of what is left, so they are exact however small, and 0 if nothing is.
        """
        steps, places = [{}], [int(self.begin[word])]
        for path in taken:
            node = 0
            for edge in path.tolist():
                if edge not in steps[node]:
                    steps[node][edge] = len(steps)
                    steps.append({})
                    places.append(int(self.onward[edge]))
                node = steps[node][edge]
        left = [np.empty(0)] * len(steps)
        for node in reversed(range(len(steps))):
            if places[node] < self.end:
                low, high = self.first[places[node]], self.first[places[node] + 1]
                left[node] = np.exp(self.logs[low:high])
                for edge, after in steps[node].items():
                    left[node][edge - low] *= left[after].sum()
        return steps, left

    def draw_other(self, word: int, key: int, taken: list[np.ndarray]) -> tuple[list[int], float]:
        """Random segmentation of one word that is none of ``taken``, and its log chance."""
        steps, options = self.beside(word, taken)
        place, node, found, chance = int(self.begin[word]), 0, [], 0.0
        while place < self.end:
            low, high = int(self.first[place]), int(self.first[place + 1])
            reached = np.cumsum(np.exp(self.logs[low:high]) if node is None else options[node])
            goal = uniform(np.array([key + len(found)], np.uint64) * GOLDEN)[0] * reached[-1]
            edge = low + min(int(np.searchsorted(reached, goal, "right")), high - low - 1)
            node = None if node is None else steps[node].get(edge)
            found.append(edge)
            chance += float(self.logs[edge])
            place = int(self.onward[edge])
        return found, chance


class Draws:
    """Drawn words, numbered in the order of drawing: their edges, log chances and the chances of all others."""

    def __init__(self):
        self.edges, self.starts, self.counts = np.empty((3, 0), np.int64)
        self.logs, self.others = np.empty((2, 0))

    def add(self, edges: np.ndarray, counts: np.ndarray, logs: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Numbers of the new words."""
        starts = len(self.edges) + np.cumsum(counts) - counts
        self.edges = np.concatenate([self.edges, edges])
        self.starts = np.concatenate([self.starts, starts])
        self.counts = np.concatenate([self.counts, counts])
        self.logs = np.concatenate([self.logs, logs])
        self.others = np.concatenate([self.others, others])
        return np.arange(len(self.logs) - len(logs), len(self.logs))

    def path(self, word: int) -> np.ndarray:
        return self.edges[self.starts[word] : self.starts[word] + self.counts[word]]


@dataclass
class Search:
    """Samples of one text, and the disjoint sets that hold all its other segmentations.

    Every set has the largest perturbed log probability in it.  The best set yields the next
    sample and is split: for every word, those that agree before it and differ there.  This
    draws without replacement.
    """

    words: np.ndarray
    key: int
    best: float
    start: int = 0
    taken: list[int] = field(default_factory=list)
    found: list[tuple[np.ndarray, float, float]] = field(default_factory=list)
    sets: list[tuple[np.ndarray, np.ndarray, int, list[int]]] = field(default_factory=list)

    def add(self, sample: np.ndarray, draws: Draws, lattices: Lattices) -> None:
        """Take a sample (numbers of drawn words) and split the set that it came from."""
        logs = draws.logs[sample]
        before = np.concatenate([[0.0], np.cumsum(logs)])
        self.found.append((sample, float(before[-1]), self.best))
        rest = draws.others[sample[self.start :]]
        if self.taken:
            known = [draws.path(word) for word in [*self.taken, int(sample[self.start])]]
            rest[0] = lattices.beside(self.words[self.start], known)[1][0].sum()
        noises = uniform(np.uint64(self.key) + np.arange(len(rest), dtype=np.uint64) * GOLDEN + np.uint64(len(self.found)))
        with np.errstate(divide="ignore", over="ignore"):
            mass = before[self.start : -1] + np.log(rest)
            # Largest perturbed value in each set, given that it lies below the one just taken.
            values = mass - np.log(np.exp(mass - self.best) - np.log(noises))
        self.sets.append((values, sample, self.start, self.taken))
        self.best = max(float(values.max(initial=-np.inf)) for values, *_ in self.sets)

    def turn(self) -> np.ndarray:
        """Go to the best set; returns the sample from which it branches off at ``start``."""
        values, parent, begin, known = next(found for found in self.sets if self.best in found[0])
        place = int(values.argmax())
        values[place] = -np.inf
        self.start = begin + place
        self.taken = [*(known if not place else []), int(parent[self.start])]
        return parent


def branched(searches: list[Search], lattices: Lattices, draws: Draws, turn: int) -> list[tuple[Search, np.ndarray, int]]:
    """For each text its next sample up to the word that must differ, and the place after it."""
    edges, counts, logs, parents = [], [], [], []
    for search in searches:
        parent = search.turn()
        key = (search.key + (turn << 40)) % (1 << 62)
        path, chance = lattices.draw_other(search.words[search.start], key, [draws.path(word) for word in search.taken])
        parents.append(parent)
        edges += path
        counts.append(len(path))
        logs.append(chance)
    logs = np.array(logs)
    others = draws.add(np.array(edges, np.int64), np.array(counts, np.int64), logs, -np.expm1(logs))
    return [
        (search, np.append(parent[: search.start], other), search.start + 1)
        for search, parent, other in zip(searches, parents, others, strict=True)
    ]


class Segmenter:
    """Samples segmentations of whole texts; pieces never reach over the start of a word."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=os.path.expandvars(model_file))
        self.pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.bytes_from = self.pieces.index("<0x00>")
        self.vocabulary = Vocabulary(
            {
                piece: i
                for i, piece in enumerate(self.pieces)
                if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))
            }
        )

    def sample(self, texts: list[str], samples: int, seeds: list[int]) -> list[list[tuple[bytes, float, float]]]:
        """Up to ``samples`` distinct segmentations of each text: piece ids, log probability, inclusion score.

        The inclusion score is the chance that a segmentation passes the best one left out.
        Draws depend on the text and its seed alone, not on the texts beside it.
        """
        numbers, draws = WordNumbers(), Draws()
        split = [text.split(" ") if text else [] for text in texts]
        words = [np.fromiter(map(numbers.__getitem__, part), np.int64, len(part)) for part in split]
        lattices = Lattices(list(numbers), self.vocabulary)
        searches = [
            Search(part, seed, -log(-log(uniform(np.array([seed], np.uint64))[0])))
            for part, seed in zip(words, seeds, strict=True)
        ]
        waiting = [(search, np.empty(0, np.int64), 0) for search in searches]
        for turn in range(samples):
            # The words after the branch are drawn for all texts together.
            places = [np.arange(begin, len(search.words)) for search, _, begin in waiting]
            keys = [
                mixed(np.uint64(search.key) + (part.astype(np.uint64) << np.uint64(16)) + np.uint64(turn + 1))
                for (search, *_), part in zip(waiting, places, strict=True)
            ]
            wanted = [search.words[begin:] for search, _, begin in waiting]
            if not waiting:
                break
            fresh = draws.add(*lattices.draw(np.concatenate(wanted), np.concatenate(keys)))
            fresh = np.split(fresh, np.cumsum([len(part) for part in wanted])[:-1])
            for (search, kept, _), rest in zip(waiting, fresh, strict=True):
                search.add(np.concatenate([kept, rest]), draws, lattices)
            waiting = [search for search, *_ in waiting if search.best > -np.inf]
            if turn < samples - 1:
                waiting = branched(waiting, lattices, draws, turn)
        return self.spelled(searches, lattices, draws)

    def spelled(self, searches: list[Search], lattices: Lattices, draws: Draws) -> list[list[tuple[bytes, float, float]]]:
        """The samples of each text with their piece ids."""
        result = []
        for search in searches:
            result.append([])
            for sample, chance, _ in search.found:
                counts = draws.counts[sample]
                places = np.repeat(draws.starts[sample] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                ids = self.in_bytes(lattices.piece[draws.edges[places]])
                passed = -np.expm1(-np.exp(min(700.0, chance - search.best))) if search.best > -np.inf else 1.0
                result[-1].append((ids.astype("<u4").tobytes(), chance, float(passed)))
        return result

    def in_bytes(self, pieces: np.ndarray) -> np.ndarray:
        """Piece ids, with the ids of its UTF-8 bytes for each character that has no piece."""
        bare = np.flatnonzero(pieces >= SPELLED)
        if not len(bare):
            return pieces
        text = "".join(map(chr, (pieces[bare] - SPELLED).tolist())).replace(" ", SPACE)
        spelled = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
        widths = np.ones(len(pieces), np.int64)
        starts = np.flatnonzero(spelled & 0xC0 != 0x80)
        widths[bare] = np.diff(starts, append=len(spelled))
        result, in_bytes = np.repeat(pieces, widths), np.repeat(pieces >= SPELLED, widths)
        result[in_bytes] = self.bytes_from + spelled.astype(np.int64)
        return result

    def decode(self, ids: list[int]) -> str:
        """The text that the pieces spell."""
        spelled = bytearray()
        for i in ids:
            if self.bytes_from <= i < self.bytes_from + 256:
                spelled.append(i - self.bytes_from)
            else:
                spelled += self.pieces[i].replace(SPACE, " ").encode()
        return spelled.decode("utf-8", "replace")[1:]


def sample_segmentations(
    docs: DataFrame,
    model_file: str,
    samples: int = SAMPLES,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``samples`` distinct segmentations of every text, most favoured first.

    Returns ``id_col``, ``sample`` (from 0), ``piece_ids`` (little-endian 32-bit), ``log_prob``
    and ``inclusion``.  Draws depend on ``seed`` and the row's id alone, so a repeated task
    gives the same rows.  A text with fewer segmentations returns them all; a null or empty
    text has one, without pieces.  Repeated rows repeat their samples.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(model_file)
        for batch in batches:
            size = pc.cumulative_sum(pc.utf8_length(batch.column(1)).cast(pa.int64())).to_numpy()
            cuts = np.flatnonzero(np.diff(size // CHARS_AT_ONCE, prepend=0))
            for begin, end in pairwise([0, *(cuts[cuts > 0]).tolist(), batch.num_rows]):
                part = batch.slice(begin, end - begin)
                docs, texts = (column.to_pylist() for column in part.columns)
                found = segmenter.sample(texts, samples, [xxh3_64_intdigest(f"{seed} {doc}") for doc in docs])
                origin = np.repeat(np.arange(len(found)), [len(rows) for rows in found])
                numbers = pa.array([i for rows in found for i in range(len(rows))], pa.int32())
                columns = zip(*(row for rows in found for row in rows), strict=True)
                types = (pa.binary(), pa.float64(), pa.float64())
                arrays = [pa.array(column, kind) for column, kind in zip(columns, types, strict=True)]
                ids = part.column(0).take(pa.array(origin, pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [ids, numbers, *arrays], ["id", "sample", "piece_ids", "log_prob", "inclusion"]
                )

    schema = f"id {rows.schema['id'].dataType.simpleString()}, sample int, piece_ids binary, log_prob double, inclusion double"
    return rows.mapInArrow(work, schema).withColumnRenamed("id", id_col)


def decode_segmentations(rows: DataFrame, model_file: str, ids_col: str = "piece_ids") -> DataFrame:
    """``rows`` with ``decoded``: the text that each row's pieces spell; null ids give null."""

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        segmenter = Segmenter(model_file)
        for ids in batches:
            yield ids.map(lambda raw: None if raw is None else segmenter.decode(np.frombuffer(raw, "<u4").tolist()))

    return rows.withColumn("decoded", decoded(ids_col))
