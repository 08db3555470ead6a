"""Operators on texts against brute force, over small rows that hold the odd cases."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from corpus_pipeline import STAGES
from tripflow.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tripflow.llm.minhash_dedup import near_duplicates
from tripflow.llm.substring_dedup import drop_repeated_passages, suspected_passages

# Made-up words; the texts mean nothing.
STORY = [f"word{i}" for i in range(400)]
CHANGED = [*STORY[:200], "other", *STORY[201:]]
TEXTS = [
    (1, " ".join(STORY)),
    (2, "\n".join(STORY) + " "),
    (3, " ".join(CHANGED)),
    (4, " ".join(reversed(STORY))),
    (5, None),
    (6, ""),
    (7, "two words"),
    (8, "Two  words"),
    (None, " ".join(STORY)),
    (9, "intro " + " ".join(STORY[100:170]) + " outro"),
    (9, "intro " + " ".join(STORY[100:170]) + " outro"),
    (10, "again " * 3000),
    (11, "x" * 100_000),
]
SCHEMA = "doc_id long, text string, kept string, n long, digest string"


@pytest.fixture(scope="module")
def docs(spark):
    """Rows with extra columns whose names an operator might use itself."""
    return spark.createDataFrame([(i, text, "mine", 1, "mine") for i, text in TEXTS], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates_match_brute_force(docs):
    squeezed = [re.sub(r"[\x20\x09-\x0D]+", "", text or "") for _, text in TEXTS]
    groups = defaultdict(list)
    for (i, text), content in zip(TEXTS, squeezed, strict=True):
        groups[content].append((len(text or ""), i is not None, -(i or 0), i))
    expected = sorted(
        (str(i), str(max(groups[content])[3]), len(groups[content]))
        for (i, _), content in zip(TEXTS, squeezed, strict=True)
    )
    rows = exact_duplicates(docs).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size) for r in rows) == expected
    assert all(r.kept == (r.doc_id == r.keep_id) for r in rows)


def test_dropping_exact_duplicates_keeps_columns_and_one_of_each(docs):
    left = drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    # 2 is longer than 1 by a space; 8 has one more than 7 but differs in case.
    assert sorted(str(r.doc_id) for r in left.collect()) == sorted("2 3 4 5 7 8 9 10 11".split())


def test_exact_duplicates_are_dropped_row_by_row(spark):
    rows = [(1, "one text"), (1, "one text"), (1, "onetext"), (1, "other text"), (2, "other text")]
    rows += [(None, "one text"), (None, "no id"), (None, "no id"), (None, "no  id"), (None, "alone"), (3, None), (3, "")]
    left = drop_exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.text or "") for r in left) == [
        ("1", "one text"), ("1", "other text"), ("3", ""), ("None", "alone"), ("None", "no  id")
    ]


def shingle_set(text):
    words = (text or "").encode().lower().split()
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def test_near_duplicates_match_brute_force(docs):
    sets = [(i, shingle_set(text)) for i, text in TEXTS]
    lowest = {i: i for i, _ in TEXTS if i is not None}
    for _ in TEXTS:
        for i, one in sets:
            for j, two in sets:
                if i and j and one and 100 * len(one & two) >= 85 * len(one | two):
                    lowest[i] = lowest[j] = min(lowest[i], lowest[j])
    expected = sorted((str(i), len(found), str(lowest.get(i))) for i, found in sets)
    rows = near_duplicates(docs).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in rows) == expected
    assert lowest[3] == 1 and lowest[8] == 7


def test_pipeline_drops_texts_from_four_fifths_on(spark):
    # Changing one word in the middle replaces 5 shingles of 46: a similarity of 41 / 51, or 0.804.
    # In the last text it is one of 44 words: 35 / 45, or 0.78.
    long, short = STORY[:50], STORY[100:144]
    texts = [long, [*long[:25], "other", *long[26:]], short, [*short[:20], "other", *short[21:]]]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id for r in dict(STAGES)["near dedup"](spark, docs, "").collect()} == {0, 2, 3}
    assert near_duplicates(docs).where("kept").count() == 4


def without_repeated_passages(texts):
    """Id, words, words removed and hash of what is left, compared window by window."""
    split = [(i, (text or "").encode().split()) for i, text in texts]
    first = {}
    for i, words in split:
        for start in range(len(words) - 49 if i is not None else 0):
            window = tuple(words[start : start + 50])
            first[window] = min(i, first.get(window, i))
    found = []
    for i, words in split:
        gone = set()
        for start in range(len(words) - 49 if i is not None else 0):
            if first[tuple(words[start : start + 50])] < i:
                gone.update(range(start, start + 50))
        kept = b" ".join(word for place, word in enumerate(words) if place not in gone)
        found.append((str(i), len(words), len(gone), hashlib.sha256(kept).hexdigest()))
    return sorted(found)


def stripped(docs, **options):
    rows = drop_repeated_passages(docs, **options).collect()
    return sorted((str(r.doc_id), r.n_words, r.n_removed, hashlib.sha256(r.text.encode()).hexdigest()) for r in rows)


def test_repeated_passages_match_brute_force(docs):
    expected = without_repeated_passages(TEXTS)
    assert stripped(docs) == expected
    assert sum(row[2] for row in expected) > 500


@pytest.mark.parametrize("width_bits", [6, 12])
def test_a_full_sketch_changes_no_result(spark, width_bits):
    draw = random.Random(width_bits)
    # Made-up texts put together from few passages, cut and changed at random places.
    passages = [[draw.choice("abcdefgh") * draw.randrange(1, 9) for _ in range(draw.randrange(60, 200))] for _ in range(12)]
    passages += [["same"] * 300, ["one", "two"] * 90]
    texts = []
    for i in range(120):
        words = [word for part in draw.choices(passages, k=draw.randrange(1, 5)) for word in part[draw.randrange(30) :]]
        for _ in range(draw.randrange(4)):
            words[draw.randrange(len(words))] = "changed"
        texts.append((i // 2 if i % 10 == 0 else i, " ".join(words)))
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    assert stripped(docs, width_bits=width_bits) == without_repeated_passages(texts)


def test_texts_without_repeats_have_no_suspected_passages(spark):
    """However many they are: here they have far more passages than the filter has places."""
    texts = [(i, i, i, " ".join(f"word{i}-{place}" for place in range(200))) for i in range(60)]
    shared = " ".join(f"shared{place}" for place in range(60))
    docs = spark.createDataFrame([*texts, (60, 60, 60, shared)], "row long, check long, id long, text string")
    assert suspected_passages(docs, 50, 6).count() == 0
    copies = docs.where("row = 60").selectExpr("row + 1 as row", "check", "id + 1 as id", "text")
    assert {row.id for row in suspected_passages(docs.union(copies), 50, 12).collect()} >= {60, 61}


@pytest.mark.parametrize("operator", [exact_duplicates, near_duplicates, drop_repeated_passages])
def test_empty_table(empty, operator):
    assert operator(empty).count() == 0


def test_stages_keep_the_columns(docs):
    for name, stage in STAGES[1:4]:
        assert stage(docs.sparkSession, docs, "").columns == docs.columns, name


def test_passage_stage_keeps_untouched_texts(spark):
    passage = " ".join(STORY[:60])
    rows = [(1, passage + "\n new\tlines", 7), (2, passage, 7), (3, passage + " and more", 7), (4, None, 7), (5, "", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int")
    left = {tuple(row) for row in dict(STAGES)["passage dedup"](spark, docs, "").collect()}
    assert left == {rows[0], (3, "and more", 8), rows[3], rows[4]}


def test_tight_groups_with_few_links_between_them_form_one(spark):
    """Each text is closest to its own group; only some pairs across are similar enough."""
    words = [f"term{i}" for i in range(200)]
    rows = []
    for group in range(3):
        words[group * 60 : group * 60 + 8] = [f"new{group}-{i}" for i in range(8)]
        rows += [(12 * group + i, " ".join([*words, f"end{i}"])) for i in range(12)]
    found = near_duplicates(spark.createDataFrame([*rows, (99, "apart " * 9)], "doc_id long, text string")).collect()
    assert {row.component_id for row in found if row.doc_id != 99} == {0}
    assert [row.doc_id for row in found if row.kept and row.doc_id != 99] == [0]
