"""Queries that run the corpus operators with default settings on the tables in a data directory.

The tables are `documents` (doc_id, text, source), `labels` (doc_id, toxic), `embeddings` (vec_id,
embedding) and `pages` (page_id, url, html), each at `<data_dir>/<name>.parquet`.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, size

from tapewatch.llm import (
    backoff,
    hamming_search,
    line_dedup,
    mixing,
    packing,
    quality,
    simhash,
)
from tapewatch.llm.main_text import extract_main_text
from tapewatch.llm.token_files import read_token_files, write_token_files
from tapewatch.llm.tokenizer import TextEncoder
from tapewatch.llm.toxicity.scoring import score_toxicity
from tapewatch.llm.toxicity.training import train_toxicity_model
from tapewatch.operators.rows import alias_columns, repartition_if_small
from tapewatch.sources.storage import output_folder

EOS_TOKEN_ID = 1
FILE_VOCABULARY = "word_bpe_49k.json"
PACKING_VOCABULARY = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (1, 2, 3)
TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_encoder(vocabulary: str, tokenizer_dir: str | None = None) -> TextEncoder:
    """Load the encoder for a vocabulary file in `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    vocabulary_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return TextEncoder(os.path.join(vocabulary_dir, vocabulary), EOS_TOKEN_ID)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model built from all other documents."""
    return backoff.backoff_scores(_read_documents(spark, data_dir))


def huffman_token_files(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as Huffman-encoded token files and read back one row per document."""
    target = output_folder(spark, target)
    encoder = load_encoder(FILE_VOCABULARY, tokenizer_dir)
    write_token_files(_read_documents(spark, data_dir), target, encoder)
    return (
        read_token_files(spark, target)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on three quarters of the labels and score every document."""
    documents = _read_documents(spark, data_dir)
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return score_toxicity(
        documents, train_toxicity_model(documents, train_labels)
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("clauses").alias("n_clauses"),
    )


def harmonic_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the corpus into sequences of 2,048 tokens and return the location of each piece."""
    documents = read_table(spark, data_dir, "documents")
    encoder = load_encoder(PACKING_VOCABULARY, tokenizer_dir)
    return packing.explode_pieces(
        packing.pack_documents(documents, encoder, stored=True)
    ).drop("ids")


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality from its own metrics and its host's failure rate."""
    return quality.evaluate_quality(read_table(spark, data_dir, "documents"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    return simhash.find_near_duplicate_groups(_read_documents(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line passages across all documents, keeping the first occurrence."""
    deduplicated = line_dedup.find_repeated_lines(
        read_table(spark, data_dir, "documents")
    )
    n_removed = size("removed_lines").cast("bigint").alias("n_removed_lines")
    return deduplicated.select("doc_id", "text", "n_lines", n_removed)


def hamming_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth vector by sign-bit Hamming distance."""
    code = hamming_search.binarize_vector("embedding")
    codes = read_table(spark, data_dir, "embeddings").select(
        *alias_columns(id=col("vec_id"), code=code)
    )
    nearest = hamming_search.find_nearest_codes(
        codes, codes.filter(col("id") % 100 == 0)
    )
    return nearest.withColumnRenamed("id", "vec_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-document mix plan, with source weights 1, 2 and 3 assigned round-robin."""
    documents = read_table(spark, data_dir, "documents")
    return mixing.plan_mix(
        documents, mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of every web page as plain text."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(repartition_if_small(pages))
