"""Queries that run each corpus operator with production settings on a directory of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletrace.llm.byte_bpe import encode_documents
from tabletrace.llm.compression_bands import QualityRules, fit_bands, evaluate_quality
from tabletrace.llm.jaccard_join import cluster_by_jaccard
from tabletrace.llm.language_id import fit_language_model, identify_languages
from tabletrace.llm.lattice_dedup import find_near_duplicate_vectors
from tabletrace.llm.main_text import extract_main_text, fit_block_weights
from tabletrace.llm.packing import pack_documents
from tabletrace.llm.resharding import reshard
from tabletrace.llm.shard_layout import read_shards, build_table_layout
from tabletrace.llm.tables import load_corpus_table, table_path
from tabletrace.llm.token_ids import (
    ID_BYTES,
    TextEncoder,
    vocabulary_path,
    with_token_ids,
)
from tabletrace.llm.token_store import read_token_store, write_token_store
from tabletrace.llm.url_filter import UrlRule, apply_rules, fit_url_model, classify_urls
from tabletrace.scratch import scratch_folder

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
END_ID = 1
SEQUENCE_LENGTH = 4096
N_SHARDS = 16
# Document size for shard balancing: text length in bytes, plus one for the end marker.
DOCUMENT_SIZE_SQL = "coalesce(octet_length(text), 0) + 1L"
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out of language identification training."""
    return F.expr("crc32(CAST(doc_id AS STRING)) % 4 <=> 2")


def get_training_encoder(spark: SparkSession) -> TextEncoder:
    """Return the tokenizer used for sequence packing and the token store."""
    return TextEncoder(spark, vocabulary_path(WORD_VOCABULARY), END_ID)


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit compression bands to the corpus and return per-document word counts and quality."""
    documents_df = load_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text"
    )
    return evaluate_quality(documents_df, QualityRules(fit_bands(documents_df))).drop(
        "text"
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages_df = load_corpus_table(spark, data_dir, "pages").select(
        "page_id", "url", "html"
    )
    return extract_main_text(pages_df, fit_block_weights(pages_df)).drop("html")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the held-out set."""
    documents_df = load_corpus_table(spark, data_dir, "documents")
    model = fit_language_model(documents_df.where(~is_held_out()))
    return identify_languages(documents_df, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        F.size("spans").alias("n_spans"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of embeddings linked by a cosine similarity of at least 0.9."""
    return find_near_duplicate_vectors(
        load_corpus_table(spark, data_dir, "embeddings"), min_cosine=0.9
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    documents_df = load_corpus_table(spark, data_dir, "documents")
    return pack_documents(
        with_token_ids(documents_df, get_training_encoder(spark)), SEQUENCE_LENGTH
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with a Jaccard similarity of at least 85% on four-word shingles."""
    documents_df = load_corpus_table(spark, data_dir, "documents")
    return cluster_by_jaccard(documents_df, n_words=4, percent=85).drop("text_hash")


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's byte-level token ids and decoded text."""
    documents_df = load_corpus_table(spark, data_dir, "documents")
    return encode_documents(
        documents_df, vocabulary_path(BYTE_RANKS), round_trip=True
    ).selectExpr(
        "doc_id",
        "CAST(size(ids) AS BIGINT) AS n_tokens",
        "sha2(array_join(CAST(ids AS ARRAY<STRING>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, using rule matches as training labels."""
    pages_df = load_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(
        pages_df, URL_RULES, fit_url_model(apply_rules(pages_df, URL_RULES))
    ).drop("url")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance the `documents` table into shards of equal byte size and read them back."""
    size = F.expr(DOCUMENT_SIZE_SQL)
    old_layout = build_table_layout(spark, table_path(data_dir, "documents"), N_SHARDS)
    new_layout = reshard(
        spark, old_layout, [1] * N_SHARDS, size, scratch_folder(spark, "shards")
    ).layout
    return read_shards(spark, new_layout).select(
        "doc_id",
        size.alias("size"),
        F.expr("crc32(coalesce(text, '')) AS text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token planes and read back their offsets, lengths and checksums."""
    documents_df = load_corpus_table(spark, data_dir, "documents")
    store_dir = scratch_folder(spark, "tokens")
    write_token_store(documents_df, get_training_encoder(spark), store_dir)
    return read_token_store(spark, store_dir).selectExpr(
        "doc_id",
        "start",
        f"length(ids) DIV {ID_BYTES} AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )
