"""Ready-made jobs over a folder with the tables ``documents``, ``labels``, ``pages`` and ``embeddings``.

Each takes ``(spark, tables_dir)``, applies one operator to the whole table and returns a
compact result: ids, decisions and digests instead of texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import language_id, packing, quality
from tripflow.llm.exact_dedup import exact_duplicates
from tripflow.llm.fitted_packing import pack_whole_documents
from tripflow.llm.main_text import extract_main_text
from tripflow.llm.minhash_dedup import near_duplicates
from tripflow.llm.near_vectors import near_vectors
from tripflow.llm.segmentation import sample_segmentations
from tripflow.llm.substring_dedup import drop_repeated_passages
from tripflow.llm.warc import read_archives, write_archives
from tripflow.session import new_work_dir


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def fold(id_col: str, folds: int):
    """Fixed fold of a row, for splitting off held-out rows."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def mark_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the equal one that stays, and the hash of its squeezed text."""
    found = exact_duplicates(read(spark, tables_dir, "documents"))
    digest = F.coalesce("text_sha256", F.sha2("text", 256))
    return found.select("doc_id", "keep_id", "group_size", "kept", digest.alias("text_sha256"))


def pack_into_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens."""
    pieces = packing.pack_documents(read(spark, tables_dir, "documents"), "$TOKENIZER_DIR/byte_bpe_50k.tiktoken")
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def fit_into_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document lies in as few sequences of 2048 tokens as possible, whole if it fits."""
    pieces = pack_whole_documents(read(spark, tables_dir, "documents"), "$TOKENIZER_DIR/word_bpe_49k.json")
    return pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    docs = read(spark, tables_dir, "documents")
    known = language_id.training_documents(docs.where(fold("doc_id", 5) != 0))
    found = language_id.identify_language(docs, language_id.learn_prototypes(known))
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_model(spark: SparkSession, tables_dir: str) -> quality.QualityModel:
    """Model learned from three quarters of the labelled documents."""
    labels = read(spark, tables_dir, "labels").where(fold("doc_id", 4) != 2)
    return quality.train_quality_model(read(spark, tables_dir, "documents"), labels)


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document."""
    scored = quality.score_quality(read(spark, tables_dir, "documents"), quality_model(spark, tables_dir))
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    return scored.select(
        "doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"), F.col("accepted").cast("int").alias("predicted")
    )


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(read(spark, tables_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as its archive record tells it, after writing all pages to archives."""
    folder = new_work_dir(spark, "archives")
    records = read_archives(write_archives(read(spark, tables_dir, "pages"), folder), folder)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")


def strip_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document repeat earlier ones, and the hash of what is left."""
    stripped = drop_repeated_passages(read(spark, tables_dir, "documents"))
    return stripped.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def link_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every embedding its number of near duplicates and its group."""
    return near_vectors(read(spark, tables_dir, "embeddings"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document its group of near duplicates."""
    return near_duplicates(read(spark, tables_dir, "documents"))


def sample_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two distinct segmentations of every document, for training on varied pieces."""
    return sample_segmentations(read(spark, tables_dir, "documents"), "$TOKENIZER_DIR/piece_bpe_32k.model")
