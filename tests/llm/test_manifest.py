"""The manifest against trees that plain Python builds."""

from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from tripflow.llm import manifest


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(row):
    values = [None if value is None else str(value) for value in row[:5]]
    return digest("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def climb(nodes):
    """Top of a list of digests, and the proof steps of each."""
    steps, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for row, place in enumerate(places):
            run = nodes[place - place % 3 : place - place % 3 + 3]
            steps[row].append(("".join(run[: place % 3]), "".join(run[place % 3 + 1 :])))
        nodes = [digest("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
        places = [place // 3 for place in places]
    return nodes[0], steps


def expected(rows):
    trees = defaultdict(list)
    for row in rows:
        trees[row[1]].append(row)
    names = sorted(trees, key=lambda name: (name is not None, (name or "").encode()))
    for tree in trees.values():
        tree.sort(key=lambda row: (row[0] is not None, row[0] or 0, leaf(row)))
    climbed = {name: climb([leaf(row) for row in trees[name]]) for name in names}
    root, upper = climb([climbed[name][0] for name in names])
    return sorted(
        (str(row[0]), leaf(row), climbed[name][0], root, tuple(steps + upper[at]))
        for at, name in enumerate(names)
        for row, steps in zip(trees[name], climbed[name][1], strict=True)
    )


# Invented rows: one source of several blocks, small ones, null values, repeated rows and ids.
ROWS = [(i, "big", "en", i % 7, f"text {i}\n", "own") for i in range(1500)]
ROWS += [(i, f"s{i % 9}", None, None, "é" * (i % 5), None) for i in range(2000, 2040)]
ROWS += [(1, None, None, None, None, None), (None, None, "x", 1, "", None), (5, "", "x", 1, "a", "b"), (7, "big", "en", 0, "text 7\n", "own")] * 2
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string"


def as_tuples(rows):
    found = [(str(r.doc_id), r.leaf, r.subroot, r.root, tuple((s.left, s.right) for s in r.proof)) for r in rows]
    return sorted(found)


def test_manifest_equals_plain_trees(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA).repartition(5)
    found = manifest.build_manifest(docs).withColumn("again", manifest.folded(F.col("leaf"), F.col("proof")))
    rows = found.collect()
    assert as_tuples(rows) == expected(ROWS)
    assert all(row.again == row.root for row in rows)


def test_small_tables(spark):
    docs = spark.createDataFrame(ROWS[:1], SCHEMA)
    (row,) = manifest.build_manifest(docs, keep=("leaf",)).drop("leaf").collect()
    assert row.proof == [] and row.root == row.subroot == leaf(ROWS[0])
    assert manifest.build_manifest(docs.limit(0)).collect() == []


def test_changed_rows_do_not_fold_to_the_root(spark):
    docs = spark.createDataFrame(ROWS[:40], SCHEMA)
    changed = docs.withColumn("text", F.when(F.col("doc_id") == 3, "changed by the test").otherwise(F.col("text")))
    now = changed.withColumn("now", manifest.row_digest()).select("doc_id", "now")
    found = manifest.build_manifest(docs).join(now, "doc_id")
    bad = found.where(manifest.folded(F.col("now"), F.col("proof")) != F.col("root"))
    assert [row.doc_id for row in bad.collect()] == [3]
