"""Dataset history queries over the runs recorded in a directory of Parquet tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tabletrace.history import (
    catalog,
    changes,
    current,
    drift,
    provenance,
    repeats,
    versions,
)
from tabletrace.scratch import scratch_folder
from tabletrace.sources.tables import split_by_date, load_runs


def dataset_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every dataset with its role and usage."""
    return catalog.dataset_catalog(load_runs(spark, data_dir))


def dataset_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dataset dependencies, how often each occurred and whether it is still active."""
    return catalog.dataset_dependencies(load_runs(spark, data_dir))


def stale_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return datasets that are older than at least one of their inputs."""
    return catalog.stale_datasets(load_runs(spark, data_dir))


def run_input_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upstream run that wrote each input of each run."""
    return provenance.run_input_provenance(load_runs(spark, data_dir))


def overwrite_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return writes that overwrote another job's output."""
    return provenance.overwrite_conflicts(load_runs(spark, data_dir))


def broken_column_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return input columns that are missing or have a different type in the upstream write."""
    return provenance.broken_column_reads(load_runs(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return columns added, removed or retyped between consecutive writes of a dataset."""
    return drift.schema_drift(load_runs(spark, data_dir))


def lineage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity intervals of each column lineage link."""
    return drift.lineage_history(load_runs(spark, data_dir))


def plan_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct versions of the logic that writes each dataset."""
    return versions.plan_versions(load_runs(spark, data_dir))


def plan_change_explanation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operations and columns that differ between consecutive versions."""
    return changes.diff_plan_versions(load_runs(spark, data_dir))


def column_formulas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current formula for each column of each dataset."""
    return current.column_formulas(load_runs(spark, data_dir))


def repeated_computations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return equivalent joins and aggregations that multiple jobs compute from the same inputs."""
    return repeats.repeated_computations(load_runs(spark, data_dir))


def current_lineage_upsert(
    spark: SparkSession, data_dir: str, second_batch: date = date(2025, 3, 1)
) -> DataFrame:
    """Upsert each dataset's current column lineage into a table in two batches and return it."""
    table = current.CurrentLineage(spark, scratch_folder(spark, "current-lineage"))
    for batch in split_by_date(load_runs(spark, data_dir), "arrived_at", second_batch):
        table.load(batch)
    return table.read()
