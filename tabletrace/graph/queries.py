"""Cross-job lineage queries over the recorded runs in a directory of Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tabletrace.graph import columns, datasets, fallout, trail
from tabletrace.sources.tables import load_runs, load_table

PERSONAL_COLUMNS = ("name", "gender", "salary")


def downstream_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the downstream datasets affected by a change to each dataset."""
    return datasets.downstream_impact(load_runs(spark, data_dir))


def dependency_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of datasets with circular dependencies."""
    return datasets.dependency_cycles(load_runs(spark, data_dir))


def rebuild_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a topological rebuild order for all datasets."""
    return datasets.rebuild_order(load_runs(spark, data_dir))


def lineage_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the dataset lineage graph."""
    return datasets.lineage_components(load_runs(spark, data_dir))


def dataset_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each dataset by its downstream dependents, using PageRank."""
    return datasets.dataset_importance(load_runs(spark, data_dir))


def end_to_end_column_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each column back to its root source columns."""
    return columns.end_to_end_lineage(load_runs(spark, data_dir))


def sensitive_column_spread(
    spark: SparkSession, data_dir: str, names: Sequence[str] = PERSONAL_COLUMNS
) -> DataFrame:
    """Find all columns that may be derived from employee PII."""
    return columns.trace_sensitive_columns(load_runs(spark, data_dir), names)


def redundant_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find datasets built from nearly the same source columns as another dataset."""
    return columns.redundant_datasets(load_runs(spark, data_dir))


def failed_run_fallout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find failed runs and all runs downstream of them."""
    messages = load_table(spark, data_dir, "recorder_messages")
    return fallout.failed_run_fallout(load_runs(spark, data_dir), messages)


def dataset_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every run that contributed to each dataset's current contents."""
    return trail.build_audit_trail(load_runs(spark, data_dir))
