"""Tokenised output by exact round trips, trained models by rows they have not seen."""

import os
import random
from collections import Counter
from math import exp

import numpy as np
import pytest
from tokenizers import Tokenizer

from tripflow.llm.language_id import identify_language, learn_prototypes
from tripflow.llm.packing import ByteTokenizer, balanced, pack_documents
from tripflow.llm.quality import score_quality, train_quality_model
from tripflow.llm.segmentation import Segmenter, decode_segmentations, sample_segmentations

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = f"{FOLDER}/byte_bpe_50k.tiktoken"
PIECES = f"{FOLDER}/piece_bpe_32k.model"
TEXTS = ["One two  three", " lead", "tail ", "a\nb\n\nc \n d", " x y", "", "<|endoftext|> it's 12'll", "a<|endoftext|>b", "a b  <|endoftext|> c\n<|endoftext|><|endoftext|", "é日本 ▁", "word " * 5000]


def test_tokens_equal_the_published_tokenizer():
    reference = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    expected = [found.ids for found in reference.encode_batch(TEXTS, add_special_tokens=False)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in ByteTokenizer(RANKS).encode(TEXTS)] == expected


def test_packed_pieces_give_back_every_document(spark):
    docs = spark.createDataFrame([*enumerate(TEXTS), (99, None)], "doc_id long, text string")
    rows = pack_documents(docs.repartition(2), RANKS).collect()
    texts = dict(enumerate(ByteTokenizer(RANKS).encode(TEXTS))) | {99: b""}
    for i, ids in texts.items():
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert b"".join(bytes(r.token_ids) for r in pieces) == ids + (1).to_bytes(4, "little")
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 2048
    assert pack_documents(docs.limit(0), RANKS).count() == 0


def test_differencing_balances_windows():
    sizes = [random.Random(1).randrange(1, 2000) for _ in range(300)]
    windows = balanced(sizes, 20)
    assert sorted(i for window in windows for i in window) == list(range(300))
    totals = [sum(sizes[i] for i in window) for window in windows]
    assert max(totals) - min(totals) < 0.02 * max(totals)


# Invented words of two invented languages, and invented junk.
def sentence(letters: str, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randrange(2, 8))) for _ in range(40))


def test_languages_of_unseen_texts(spark):
    rows = [(i, sentence("aeinrst", i), "one") for i in range(60)] + [(i, sentence("öükzpfa", i), "two") for i in range(60, 120)]
    docs = spark.createDataFrame([*rows, (200, None, "one"), (201, "12 %", None)], "doc_id long, text string, lang string")
    prototypes = learn_prototypes(docs.where("doc_id % 2 = 0"))
    found = {r.doc_id: r for r in identify_language(docs, prototypes).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows)
    assert found[200].lang_pred == found[201].lang_pred == "und"
    assert all(0 <= r.score <= 1 for r in found.values())
    assert identify_language(docs, {}).where("lang_pred = 'und'").count() == docs.count()


def test_quality_of_unseen_texts(spark):
    good = [(i, sentence("aeinrst", i), 1) for i in range(80)]
    bad = [(i, sentence("aeinrst", i).replace(" ", "!! "), 0) for i in range(80, 120)]
    rows = spark.createDataFrame([*good, *bad], "doc_id long, text string, quality int")
    model = train_quality_model(rows, rows.where("doc_id % 2 = 0"))
    extra = spark.createDataFrame([(500, None, 7), (501, "", 7)], rows.schema)
    scored = {r.doc_id: r for r in score_quality(rows.union(extra), model).collect()}
    assert all(scored[i].accepted == bool(label) for i, _, label in [*good, *bad])
    assert scored[500].quality_score == scored[501].quality_score
    only_good = train_quality_model(rows, rows.where("quality = 1"))
    assert only_good.score("anything") == pytest.approx(1)


def test_segmentations_are_distinct_and_decode_to_the_text(spark):
    texts = [*TEXTS, "x" * 3000, "▁▁ 😀é"]
    docs = spark.createDataFrame([*enumerate(texts), (99, None)], "doc_id long, text string")
    rows = decode_segmentations(sample_segmentations(docs, PIECES, samples=3), PIECES).collect()
    assert all(r.decoded == ("" if r.doc_id == 99 else texts[r.doc_id]) for r in rows)
    assert len({(r.doc_id, bytes(r.piece_ids)) for r in rows}) == len(rows)
    again = sample_segmentations(docs.repartition(3), PIECES, samples=3).collect()
    assert {(r.doc_id, r.sample, bytes(r.piece_ids)) for r in again} == {
        (r.doc_id, r.sample, bytes(r.piece_ids)) for r in rows
    }


def test_unlikely_segmentations_are_found_too():
    segmenter = Segmenter(PIECES)
    for text, ways in [("a", 2), ("I", 2), ("a I", 4)]:
        found = segmenter.sample([text], 9, [1])[0]
        assert len({ids for ids, *_ in found}) == len(found) == ways
        assert all(segmenter.decode(np.frombuffer(ids, "<u4").tolist()) == text for ids, *_ in found)


def test_samples_follow_the_probabilities():
    segmenter, seen, chances = Segmenter(PIECES), Counter(), {}
    for found in segmenter.sample(["qz"] * 4000, 9, list(range(4000))):
        seen[found[0][0]] += 1
        chances |= {ids: exp(chance) for ids, chance, _ in found}
    assert sum(chances.values()) == pytest.approx(1)
    assert all(abs(seen[ids] / 4000 - chance) < 0.04 for ids, chance in chances.items())
