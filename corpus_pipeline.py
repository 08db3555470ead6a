"""From raw documents to training sequences: filter, deduplicate, pack.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it keeps; the last
returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.common import stored
from tripflow.llm.exact_dedup import drop_exact_duplicates
from tripflow.llm.minhash_dedup import drop_near_duplicates
from tripflow.llm.packing import pack_documents
from tripflow.llm.quality import score_quality
from tripflow.llm.queries import quality_model, read
from tripflow.llm.substring_dedup import drop_repeated_passages


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return score_quality(docs, quality_model(spark, tables_dir)).where("accepted").select(*docs.columns)


def keep_one_of_equal_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def keep_one_of_similar_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of texts that share four fifths of their five-word sequences."""
    return drop_near_duplicates(docs, percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones have.

    Those that lose nothing stay as they are, and those that lose every word go.  ``n_chars``
    follows the text.
    """
    left = drop_repeated_passages(docs, keep_layout=True).where("n_removed = 0 or n_removed < n_words")
    if "n_chars" in docs.columns:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        left = left.withColumn("n_chars", F.when(F.col("n_removed") > 0, length).otherwise(F.col("n_chars")))
    return left.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of sequences of 2048 tokens."""
    return pack_documents(docs, "$TOKENIZER_DIR/byte_bpe_50k.tiktoken")


STAGES = [
    ("quality filter", keep_good_documents),
    ("exact dedup", keep_one_of_equal_documents),
    ("near dedup", keep_one_of_similar_documents),
    ("passage dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each to what the one before has written."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
