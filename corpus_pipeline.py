"""Corpus pipeline: language filtering, quality filtering, near-deduplication and sequence packing.

Each stage consumes the output of the previous one. Stage outputs are written to Parquet and read
back, so losing an executor recomputes at most part of one stage.

Every stage processes texts without truncation and returns an empty result for empty input. The
filters pass rows through unchanged, including nulls and extra columns of any name. The first two
evaluate each row independently, so duplicates are kept or dropped together until the third stage
deduplicates them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletrace.llm.compression_bands import QualityRules, fit_bands, evaluate_quality
from tabletrace.llm.jaccard_join import drop_near_duplicates
from tabletrace.llm.language_id import fit_language_model, identify_languages
from tabletrace.llm.packing import pack_documents
from tabletrace.llm.queries import SEQUENCE_LENGTH, get_training_encoder
from tabletrace.llm.tables import load_corpus_table
from tabletrace.llm.token_ids import with_token_ids
from tabletrace.scratch import scratch_folder

# Low enough to accept a text split evenly between two languages.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null or empty, have no letters, or are not mainly in one known language.

    Gibberish and unknown languages are dropped even if they use a known script. The model is
    trained on the `lang` column of these documents. If there are no labels to train on, all texts
    containing a letter are kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    predictions = identify_languages(_nest_rows_with_text(docs), model)
    return predictions.where(F.col("score") >= MIN_LANGUAGE_SCORE).select("document.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, empty, under 50 words, repetitive or noise."""
    evaluated = evaluate_quality(
        _nest_rows_with_text(docs), QualityRules(fit_bands(docs))
    )
    return evaluated.where("kept").select("document.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id.

    Rows with a null id or no words are never treated as duplicates and are always kept.
    """
    return drop_near_duplicates(docs, n_words=5, percent=80)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a training sequence and offset.

    A null or empty text yields one chunk containing only the end token. Rows with null or duplicate
    ids are all packed, and chunks of equal length are ordered by a hash.
    """
    return pack_documents(
        with_token_ids(docs, get_training_encoder(spark)), SEQUENCE_LENGTH
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("jaccard_join", keep_one_of_each_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in `sf_dir`.

    All stages but the last pass rows through unchanged, including any extra columns. An empty
    table produces an empty result.
    """
    docs = load_corpus_table(spark, sf_dir, "documents")
    scratch_dir = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def _nest_rows_with_text(docs: DataFrame) -> DataFrame:
    """Nest each row in a struct so that an operator's output columns cannot overwrite it."""
    return docs.select("text", F.struct("*").alias("document"))
