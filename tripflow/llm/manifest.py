"""A Merkle manifest of a dataset: a digest per row, one root over all, and a proof per row.

Rows form one tree per source.  Its nodes are hashed in runs of three until one is left, and
these tops form a tree of their own, whose top is the root.  Who holds the root can check any
single row with the row's proof alone.

Every row gets its rank in its tree, written with the digits of base three.  Within a block of
729 rows the digits are grouped away one after another, each run nesting its nodes in a struct.
Blocks become the rows of the next round, so a tree of any size takes few rounds and no task
holds more than blocks.  On the way back the structs are unfolded into proofs; rows are never
joined, only blocks take over the proof of their top.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.common import stored

RUN = 3
DIGITS = 6
BLOCK = RUN**DIGITS
ROW_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def sha256(value: Column) -> Column:
    return F.sha2(value, 256)


def row_digest(columns: tuple[str | Column, ...] = ROW_COLUMNS) -> Column:
    """Digest of a row's values, each with its length in bytes; ``-`` stands for null."""
    values = [(F.col(column) if isinstance(column, str) else column).cast("string") for column in columns]
    fields = [F.concat(F.octet_length(value).cast("string"), F.lit(":"), value) for value in values]
    return sha256(F.concat(*[F.coalesce(field, F.lit("-")) for field in fields]))


def ranked(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their ``rank`` in their ``tree`` and the tree's ``levels``.

    Sorted over all tasks; only the counts of a tree's rows in each task are added up.  So
    the rows of one large tree stay spread out.
    """
    sort = ["tree", *order]
    laid = nodes.repartitionByRange(*sort).sortWithinPartitions(*sort).withColumn("at", F.monotonically_increasing_id())
    laid = stored(laid.withColumn("task", F.shiftright("at", 33)), "ranked")
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = laid.groupBy("tree", "task").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("begin"))
    counts = counts.select(
        "tree",
        "task",
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("begin")).alias("shift"),
        levels_of(F.sum("n").over(tree)).alias("levels"),
    )
    return laid.join(counts, ["tree", "task"]).withColumn("rank", F.col("at") + F.col("shift"))


def levels_of(count: Column) -> Column:
    """How often ``count`` nodes are hashed in runs until one is left."""
    return sum((count > RUN**level).cast("int") for level in range(39))


def nested_blocks(nodes: DataFrame) -> DataFrame:
    """One row per ``tree`` and ``block``, with the block's nodes nested in ``node``.

    All groupings follow the first one's distribution, so rows are shuffled once.
    """
    digits = [F.floor(F.col("rank") / RUN**place) % RUN for place in range(DIGITS)]
    key = ["tree", "levels", "block"]
    rows = nodes.select(
        "tree",
        "levels",
        F.expr(f"rank div {BLOCK}").alias("block"),
        *[digit.cast("byte").alias(f"digit_{place}") for place, digit in enumerate(digits)],
        F.struct("digest", "item").alias("node"),
    ).repartition("tree", "block")
    for place in range(DIGITS):
        left = [f"digit_{other}" for other in range(place + 1, DIGITS)]
        run = F.sort_array(F.collect_list(F.struct(F.col(f"digit_{place}").alias("digit"), F.col("node.*"))))
        rows = rows.groupBy(*key, *left).agg(run.alias("run"))
        digest = sha256(F.array_join(F.col("run.digest"), ""))
        # A tree that has its top already passes it on.
        digest = F.when(F.col("levels") > place, digest).otherwise(F.col("run")[0]["digest"])
        rows = rows.select(*key, *left, F.struct(digest.alias("digest"), F.col("run")).alias("node"))
    return rows


def rolled_up(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of ``nodes`` (``tree``, ``rank``, ``levels``, ``digest``, ``item``), blocks of these, and so on."""
    rounds = [stored(nested_blocks(nodes), "blocks")]
    while not (higher := rounds[-1].where(f"levels > {DIGITS}")).isEmpty():
        level = (F.col("levels") - DIGITS).alias("levels")
        blocks = higher.select("tree", F.col("block").alias("rank"), level, "node.digest", F.col("block").alias("item"))
        rounds.append(stored(nested_blocks(blocks), "blocks"))
    return rounds


def tops(rounds: list[DataFrame]) -> DataFrame:
    """The top digest of every tree."""
    found = [blocks.where(f"levels <= {DIGITS}").select("tree", "node.digest") for blocks in rounds]
    return union(found)


def union(frames: list[DataFrame]) -> DataFrame:
    first, *others = frames
    for other in others:
        first = first.unionByName(other)
    return first


def unfolded(node: Column, levels: Column, place: int = DIGITS - 1) -> Column:
    """Array of the ``item`` s in a nested node, each with its ``proof`` up to that node."""

    def beside(run: Column, start: Column | int, length: Column | int) -> Column:
        return F.array_join(F.slice(run, start, length)["digest"], "")

    def of_child(child: Column, index: Column) -> Column:
        step = F.struct(beside(node["run"], 1, index).alias("left"), beside(node["run"], index + 2, RUN).alias("right"))
        step = F.when(levels > place, F.array(step)).otherwise(F.array().cast("array<struct<left:string,right:string>>"))
        if place == 0:
            return F.array(F.struct(child["item"].alias("item"), step.alias("proof")))
        inner = unfolded(child, levels, place - 1)
        return F.transform(inner, lambda row: F.struct(row["item"].alias("item"), F.concat(row["proof"], step).alias("proof")))

    return F.flatten(F.transform(node["run"], of_child))


def handed_down(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """Every ``item`` of the lowest round with its ``tree``, ``proof`` and what ``above`` has.

    ``above`` has one row per ``tree``: its ``proof`` (steps from the tree's top on) and ``trunk``.
    """
    lower = None
    for blocks in reversed(rounds):
        below = blocks.where(f"levels <= {DIGITS}").join(above, "tree")
        if lower is not None:
            deeper = blocks.where(f"levels > {DIGITS}").join(lower.withColumnRenamed("item", "block"), ["tree", "block"])
            below = below.unionByName(deeper)
        rows = below.select("tree", "trunk", "proof", F.explode(unfolded(F.col("node"), F.col("levels"))).alias("leaf"))
        lower = rows.select("tree", "trunk", "leaf.item", F.concat("leaf.proof", "proof").alias("proof"))
    return lower


def build_manifest(
    docs: DataFrame,
    columns: tuple[str, ...] = ROW_COLUMNS,
    tree_col: str = "source",
    order_col: str = "doc_id",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Digest, roots and proof of every row of ``docs``.

    Trees are the values of ``tree_col``; null is a tree of its own and comes first.  Rows are
    ordered by ``order_col`` (null first), those with equal values by digest, and repeated rows
    each get a leaf.  An empty table gives no rows.

    Returns ``order_col``, the columns in ``keep``, then ``leaf``, ``subroot`` and ``root`` (hex
    SHA-256) and ``proof``: for each level up to the root the digests ``left`` and ``right``
    of the node.  ``folded`` recomputes the root from a leaf and its proof.
    """
    kept = F.struct(F.col(order_col).alias("order"), *[F.col(name).alias(f"kept_{at}") for at, name in enumerate(keep)])
    tree = F.coalesce(F.concat(F.lit("="), F.col(tree_col).cast("string")), F.lit(""))
    leaves = docs.select(tree.alias("tree"), row_digest(columns).alias("digest"), kept.alias("kept"))
    leaves = ranked(leaves.withColumn("order", F.col("kept.order")), ["order", "digest"])
    rounds = rolled_up(leaves.withColumn("item", F.struct("kept", F.col("digest").alias("leaf"))))

    subroots = tops(rounds).select(F.lit("").alias("tree"), "digest", F.col("tree").alias("name"))
    subroots = ranked(subroots, ["name"]).withColumn("item", F.struct("name", F.col("digest").alias("subroot")))
    upper = rolled_up(subroots)
    nothing = F.array().cast("array<struct<left:string,right:string>>")
    root = tops(upper).select("tree", nothing.alias("proof"), F.col("digest").alias("trunk"))
    trunk = F.struct("item.subroot", F.col("trunk").alias("root"))
    above = stored(handed_down(upper, root).select(F.col("item.name").alias("tree"), "proof", trunk.alias("trunk")), "tops")
    return handed_down(rounds, above).select(
        F.col("item.kept.order").alias(order_col),
        *[F.col(f"item.kept.kept_{at}").alias(name) for at, name in enumerate(keep)],
        "item.leaf",
        "trunk.subroot",
        "trunk.root",
        "proof",
    )


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a row's digest and its proof."""
    return F.aggregate(proof, leaf, lambda node, step: sha256(F.concat(step["left"], node, step["right"])))


def proof_digest(proof: Column) -> Column:
    """One digest over all of a proof's digests, in order."""
    return sha256(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""))
