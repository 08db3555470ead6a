"""Exact duplicates by progressive refinement, in DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.common import stored, with_membership

PREFIX_CHARS = 256


def squeezed(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def preference(*others: str) -> Column:
    """Of equal texts the row stays for which this is largest."""
    return F.struct("chars", F.col("id").isNotNull(), -F.col("id"), *others)


def content_hashes(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` (with ``content``) into those alone with their content and hashed ones.

    The first come as they are.  The others have ``digest``, the hash of their content, in its
    place and are stored.
    """
    prefix_key = F.struct(F.char_length("content"), F.xxhash64(F.substring("content", 1, PREFIX_CHARS)))
    shared = (
        rows.select(F.xxhash64(prefix_key).alias("key"))
        .groupBy("key")
        .agg(F.count("*").alias("n"))
        .where("n > 1")
        .select("key")
    )
    split = with_membership(rows, F.xxhash64(prefix_key), shared, "suspect")
    hashed = split.where("suspect").withColumn("digest", F.sha2("content", 256)).drop("content", "suspect")
    return split.where("not suspect").drop("suspect"), stored(hashed, "content-hashes")


def squeezed_rows(docs: DataFrame, id_col: str, text_col: str, *others: Column) -> DataFrame:
    """``id``, number of ``chars`` and squeezed ``content`` of every row."""
    return docs.select(
        F.col(id_col).alias("id"),
        F.char_length(F.coalesce(F.col(text_col), F.lit(""))).alias("chars"),
        squeezed(F.col(text_col)).alias("content"),
        *others,
    )


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the texts that are equal apart from ASCII white space.

    1. Rows are grouped by length, then by a hash of their first characters.  Both are
       narrow keys, and most rows are alone with theirs.
    2. Only rows that share length and prefix have their whole content hashed, and only
       those hashes are shuffled.  The rest is told apart through a bitmap of fixed size.

    Of equal texts the row with the most characters stays, then the one with the smallest id.
    Returns one row per input row: ``id_col``, its text as ``text_col``, ``keep_id``,
    ``group_size``, ``kept``.  The text comes without white space, and only where its content
    was not hashed; otherwise ``text_sha256`` holds the hash.  Null texts count as empty, and
    all empty texts are equal.  Rows that repeat an id within a group share its fate.
    A null id stays only if no equal text has an id.  Other columns are ignored.
    """
    alone, hashed = content_hashes(squeezed_rows(docs, id_col, text_col))
    alone = alone.select(
        F.col("id").alias(id_col),
        F.col("content").alias(text_col),
        F.lit(None).cast("string").alias("text_sha256"),
        F.col("id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
    )
    groups = stored(
        hashed.groupBy("digest")
        .agg(F.max_by("id", preference()).alias("keep_id"), F.count("*").alias("group_size")),
        "content-groups",
    )
    compared = hashed.join(groups, "digest").select(
        F.col("id").alias(id_col),
        F.lit(None).cast("string").alias(text_col),
        F.col("digest").alias("text_sha256"),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
    )
    return alone.unionByName(compared)


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with exactly one row of each group of equal texts; all columns are kept.

    The row is chosen as in ``exact_duplicates``.  Each row is judged by itself, so repeated
    rows, rows without an id and different texts under one id are all told apart.
    """
    # Two hashes of id and text: rows that share them are repeats of each other.
    row = F.struct(*(F.xxhash64(F.lit(i), F.col(id_col), F.lit(i), F.col(text_col)).alias(f"h{i}") for i in range(2)))
    _, hashed = content_hashes(squeezed_rows(docs, id_col, text_col, row.alias("row")))
    distinct = hashed.groupBy("digest", "row", "chars", "id").agg(F.count("*").alias("times"))
    distinct = stored(distinct, "distinct-rows")
    best = stored(distinct.groupBy("digest").agg(F.max_by("row", preference("row")).alias("best")), "best-rows")
    judged = distinct.join(best, "digest").select(F.col("row").alias("_row"), "times", (F.col("row") == F.col("best")).alias("kept"))
    judged = stored(judged.where("not kept or times > 1"), "judged-rows")

    split = with_membership(docs.withColumn("_row", row), F.col("_row"), judged.select("_row"), "_suspect")
    # Repeats collapse before they are shuffled, however many there are.
    suspects = split.where("_suspect").dropDuplicates(["_row"])
    left = suspects.join(judged.where("not kept").select("_row"), "_row", "left_anti")
    return split.where("not _suspect").unionByName(left).select(*docs.columns)
