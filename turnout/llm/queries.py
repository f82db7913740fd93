"""Queries that run each operator on a full table in a data directory and select its main outputs."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from turnout.llm.chats import format_chats
from turnout.llm.importance import select_by_quality
from turnout.llm.language import fit_languages, identify_languages
from turnout.llm.mixing import mix_sources, round_robin_weights
from turnout.llm.near_duplicates import SimilarityConfig, near_duplicate_classes
from turnout.llm.piece_model import PieceModel
from turnout.llm.pieces import encode
from turnout.llm.quality_rules import apply_quality_rules, fit_quality_rules
from turnout.llm.search import build_index, quantise, top_k
from turnout.llm.sharding import HashRing, assign_shards
from turnout.llm.toxicity import fit_toxicity, score_toxicity
from turnout.llm.words import word_count
from turnout.workspace import materialize

# Mixing weights, assigned round-robin to the sources in name order.
SOURCE_WEIGHTS = (5, 2, 1)

PIECE_MODEL = "piece_bpe_32k.model"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load the SentencePiece model at `path`, defaulting to `PIECE_MODEL` in $TOKENIZER_DIR."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise FileNotFoundError(
            f"Set TOKENIZER_DIR to the folder that holds {PIECE_MODEL}"
        )
    return PieceModel.load(
        path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and selection flag, targeting high-quality text."""
    docs = read(spark, data_dir, "documents")
    selected = select_by_quality(docs, read(spark, data_dir, "labels"))
    return selected.select("doc_id", "log_weight", "gumbel_key", "kept")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th embedding by quantised inner product."""
    embeddings = read(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantise("embedding", 64).alias("vector"))
    return top_k(build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20)


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with assistant spans, dropping any that another extends."""
    return format_chats(read(spark, data_dir, "conversations"))


def document_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    encoded = encode(read(spark, data_dir, "documents"), load_piece_model(model_path))
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trip")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and the base or learned rule that rejects it, if any."""
    docs = read(spark, data_dir, "documents")
    evaluated = apply_quality_rules(
        docs, fit_quality_rules(docs, read(spark, data_dir, "labels"))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a mix of 150% of the corpus, up to two epochs."""
    docs = read(spark, data_dir, "documents")
    sizes = materialize(docs.select("doc_id", "source", word_count().alias("size")))
    mixed = mix_sources(sizes, col("size"), round_robin_weights(SOURCE_WEIGHTS))
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "spans"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = read(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(docs, fit_languages(docs.filter(~held_out)))
    return predictions.select("doc_id", held_out, "lang_pred", "score", "bits_per_byte")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards whose row counts differ by at most one."""
    digests = read(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "nvl(octet_length(text), 0) + 8L AS size",
        "crc32(binary(text)) AS text_crc32",
    )
    assigned = assign_shards(
        materialize(digests), HashRing(shards=24), ["doc_id", "text_crc32"]
    )
    return assigned.selectExpr(
        *digests.columns, "'rows' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity of three-word shingles."""
    config = SimilarityConfig(shingle_words=3, percent=85)
    return near_duplicate_classes(read(spark, data_dir, "documents"), config)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the labels from training."""
    docs = read(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = fit_toxicity(docs, read(spark, data_dir, "labels").filter(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out, "score", "predicted")


def _in_fold(fold: int, of: int) -> Column:
    return expr(f"crc32(binary(string(doc_id))) % {of} <=> {fold}").alias("held_out")
