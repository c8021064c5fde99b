"""One job per operator: each takes a Spark session and the folder of source tables
(``<root>/<table>.parquet``), applies the operator to the whole table and returns a
compact result in which every row names its document, vector or page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    archives, contamination, copies, divergence, nearest, packing, passages, restaurants, secrets, similarity,
    toxicity, transcripts,
)
from .tables import read


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds passwords, keys and other secrets."""
    return secrets.secret_spans(read(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1,024 tokens."""
    return packing.piece_digests(packing.pack(read(spark, root, "documents")))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best inner products for every twentieth vector among all others."""
    vectors = nearest.integer_vectors(read(spark, root, "embeddings"))
    return nearest.top_k(vectors, vectors.where("vec_id % 20 = 0"), 20)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, learnt from the labelled ones."""
    return toxicity.document_scores(read(spark, root, "documents"), read(spark, root, "labels"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """How each page is stored in web archives: with its payload, or referring to another.

    The table has no capture times; pages count as captured one second after another.
    """
    captured = F.timestamp_seconds(F.lit(1_735_689_600) + F.col("page_id") % 2_000_000_000)
    pages = read(spark, root, "pages").withColumn("captured_at", captured)
    return archives.archived(pages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats passages of benchmark items."""
    return contamination.contamination(read(spark, root, "documents"), read(spark, root, "benchmark"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What remains of each document without passages of 20 words that came earlier."""
    return passages.passage_digests(read(spark, root, "documents"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies each document belongs to, and its number of partners."""
    return similarity.similar_documents(read(spark, root, "documents"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """How probable each text is to a model of four fifths of the documents."""
    docs = read(spark, root, "documents")
    place = F.concat_ws(":", "_metadata.file_path", F.floor(F.col("_metadata.row_index") / restaurants.BLOCK_ROWS))
    docs = docs.select("doc_id", "text", place.alias("place"))
    held_out = F.coalesce(toxicity.held_out(5), F.lit(False))
    return restaurants.text_scores(docs, ~held_out, F.col("place")).select(
        "doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def chat_turns(spark: SparkSession, root: str) -> DataFrame:
    """All conversations with recovered speakers, in canonical form."""
    return transcripts.canonical_turns(read(spark, root, "conversations"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays of each group with the same text, upper and lower case aside."""
    return copies.exact_copies(read(spark, root, "documents"))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How the word use of each source differs from other sources of its language."""
    return divergence.source_divergence(read(spark, root, "documents"))
