"""Whole documents in few sequences: exact round trips, and counts close to the bound."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tripflow.llm.fitted_packing import Plan, WordTokenizer, pack_whole_documents

WORDS = os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json"
# Made-up texts with odd white space, marks, markers and control characters.
TEXTS = ["One two  three", "", " ", "a\nb\r\n\x0b c\x1cd e F", "ÉCOLE é ΟΔΟΣ don't 12345", "x<|endoftext|>y <|startoftext|>", "́ word " * 3000, "日本語 😀", "Ünïts, straße; İstanbul. ÑANDÚ!! ǅ à a, , . ?!"]


def test_words_give_the_tokenizers_ids():
    expected = [found.ids for found in Tokenizer.from_file(WORDS).encode_batch(TEXTS, add_special_tokens=False)]
    tokenizer = WordTokenizer(WORDS)
    tokenizer.limit = 3
    assert [np.frombuffer(tokenizer.encode(text), "<u4").tolist() for text in TEXTS] == expected


def test_lower_case_marks_and_markers_keep_their_ids():
    # Made-up words: capitals before combining marks, markers in capitals, runs of marks.
    texts = ["H\u0331 T\u0308 h\u0331", "<|ENDOFTEXT|> <|endoftext|>", "WORD### word,%%% Word's 'S ''", "STRASSE ÉCOLE ECOLE\u0301", "K\u0345 ÿþ Ā"]
    expected = [found.ids for found in Tokenizer.from_file(WORDS).encode_batch(texts, add_special_tokens=False)]
    tokenizer = WordTokenizer(WORDS)
    assert [np.frombuffer(tokenizer.encode(text), "<u4").tolist() for text in texts] == expected


def test_common_words_are_learned_once_and_the_rest_is_bounded(monkeypatch):
    tokenizer = WordTokenizer(WORDS)
    tokenizer.limit = 50
    learned = Counter()
    learn = tokenizer.learn

    def counted(word):
        learned[word] += 1
        return learn(word)

    monkeypatch.setattr(tokenizer, "learn", counted)
    tokenizer.known.learn = counted
    for number in range(500):
        tokenizer.encode(f"The common {'abcdefghij'[number % 10]}{'klmnopqrst'[number // 10 % 10]}{'uvwxy'[number // 100]}")
        assert len(tokenizer.known) + len(tokenizer.known.earlier) <= 2 * tokenizer.limit + 6
    assert learned[b"common"] == learned[b"the"] == 1


def test_pieces_give_back_every_document(spark):
    docs = spark.createDataFrame([*enumerate(TEXTS), (None, "no id"), (90, None), (91, "twice"), (91, "twice")], "doc_id long, text string")
    rows = pack_whole_documents(docs.repartition(3), WORDS).collect()
    tokenizer = WordTokenizer(WORDS)
    for i, text in [*enumerate(TEXTS), (None, "no id"), (90, "")]:
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert b"".join(bytes(r.token_ids) for r in pieces) == tokenizer.encode(text) + bytes(4)
        assert [r.start for r in pieces] == [2048 * at for at in range(len(pieces))]
        assert all(r.length == 2048 for r in pieces[:-1])
    assert sum(r.doc_id == 91 for r in rows) == 2
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 2048
    assert pack_whole_documents(docs.limit(0), WORDS).count() == 0


def placed(plan):
    """Tokens by sequence, with every piece checked to follow the one before."""
    pieces = sorted(
        (sequence + nth // each, offset + length * (nth % each), length)
        for length, _, number, sequence, each, offset in plan.runs
        for nth in range(number)
    )
    filled = Counter()
    for sequence, offset, length in pieces:
        assert filled[sequence] == offset
        filled[sequence] += length
    return filled


DRAWS = {
    "any": lambda draw: draw.randrange(1, 2049),
    "long": lambda draw: draw.randrange(500, 1100),
    "thirds": lambda draw: draw.choice([683, 682, 681, 1365, 1024]),
    "skewed": lambda draw: min(2048, int(draw.paretovariate(1) * 40)),
    "same": lambda draw: 700,
}


@pytest.mark.parametrize("name", DRAWS)
def test_plan_comes_close_to_the_fewest_sequences(name):
    draw = random.Random(5)
    lengths = Counter(DRAWS[name](draw) for _ in range(20_000))
    plan = Plan(lengths)
    filled = placed(plan)
    assert Counter({n: plan.given[n] for n in plan.given}) == lengths
    assert max(filled.values()) <= 2048 and len(filled) == plan.sequences
    if name == "same":
        assert plan.sequences == 10_000
    else:
        least = sum(n * count for n, count in lengths.items()) / 2048
        slack = {"long": 1.03, "any": 1.02}.get(name, 1.01)
        assert plan.sequences <= slack * least + 2


def test_few_pieces():
    assert Plan({}).sequences == 0
    assert Plan({2048: 3, 1: 1}).sequences == 4
    assert Plan({1000: 2, 48: 1}).sequences == 1
