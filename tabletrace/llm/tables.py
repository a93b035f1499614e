"""Locate and load the Parquet tables of a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a corpus table: `documents`, `pages` or `embeddings`."""
    return f"{data_dir}/{table_name}.parquet"


def load_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return spark.read.parquet(table_path(data_dir, table_name))
