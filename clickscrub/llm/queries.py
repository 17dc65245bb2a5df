"""Corpus reports: each operator applied to its whole table.

Every function takes a session and the folder that holds ``documents.parquet``
and the other tables, and returns one row per document.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscrub.llm import (
    exact_dedup,
    host_rules,
    jaccard_join,
    language_id,
    packing,
    personal_data,
    piece_codec,
    repeated_passages,
    token_counts,
    toxicity,
    whitening,
)
from clickscrub.sources.tables import read_table

SEQUENCE_TOKENS = 2048


def tokenizer_dir() -> str:
    """Folder of the public vocabularies, on every machine."""
    return os.environ["TOKENIZER_DIR"]


def piece_model() -> str:
    return os.path.join(tokenizer_dir(), "piece_bpe_32k.model")


def held_out(parts: int, remainder: int) -> Column:
    """True for the documents that a model's training must not see, chosen by a checksum of their ids."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == remainder


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents linked by a Jaccard similarity of at least 0.9 of their three-word n-grams."""
    return jaccard_join.link_texts(read_table(spark, tables_dir, "documents"), words_per_shingle=3, percent=90)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """The toxicity model, trained on labelled documents outside the held-out fifth."""
    labelled = docs.select("doc_id", "text").join(labels.select("doc_id", "toxic"), "doc_id")
    return toxicity.fit(labelled.where(~held_out(5, 0)))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.score_texts(docs, model).select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document as pieces and decode it again: number and hash of its ids, and whether its text came back."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    tokens = piece_codec.decode(piece_codec.encode(docs, piece_model()), piece_model())
    return tokens.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.xxhash64("ids").alias("ids_hash"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"),
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose texts are equal but for upper and lower case of A-Z."""
    return exact_dedup.find_copies(read_table(spark, tables_dir, "documents"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of every document, its verdict and that of its host."""
    return host_rules.judge_texts(read_table(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"), piece_model())


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_data.report_spans(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model trained on those outside the held-out quarter."""
    docs = read_table(spark, tables_dir, "documents")
    model = language_id.fit(docs.where(~held_out(4, 2)))
    return language_id.identify(docs, model).select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces in sequences of 2048 tokens."""
    return packing.pack(read_table(spark, tables_dir, "documents"), SEQUENCE_TOKENS, tokenizer_dir())


def text_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages of 50 bytes or more that an earlier document holds."""
    return repeated_passages.remove_repeats(read_table(spark, tables_dir, "documents"), min_bytes=50).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 16 leading whitened components of every embedding."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return whitening.whiten(vectors, whitening.fit(vectors, components=16))
