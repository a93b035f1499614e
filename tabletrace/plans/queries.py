"""Per-plan queries over the recorded runs in a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabletrace.plans import direct, full, structure, usage, validation
from tabletrace.scratch import scratch_folder
from tabletrace.sources.tables import load_runs


def attribute_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column name for each attribute id."""
    return structure.attribute_names(load_runs(spark, data_dir))


def source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source path of each scanned attribute."""
    return structure.source_columns(load_runs(spark, data_dir))


def output_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attributes written by each run, with their positions."""
    return structure.output_columns(load_runs(spark, data_dir))


def upstream_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance of each reachable operation from its plan's write."""
    return structure.upstream_operations(load_runs(spark, data_dir))


def expression_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last direct attribute argument of each function."""
    return direct.expression_inputs(load_runs(spark, data_dir))


def projection_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source-to-target attribute edges of each projection."""
    return direct.projection_edges(load_runs(spark, data_dir))


def column_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each written column through renames to its source. Rejects go to a scratch folder."""
    return direct.resolve_plans(
        load_runs(spark, data_dir), scratch_folder(spark, "rejected-plans")
    )


def column_lineage_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each written column to all its sources through expressions, aggregates and unions."""
    return full.column_lineage_full(load_runs(spark, data_dir))


def column_derivation_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each written column as copied, renamed, computed, aggregated or sourceless."""
    return full.column_derivation_kinds(load_runs(spark, data_dir))


def condition_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source columns that each run filters, joins or groups on."""
    return usage.condition_lineage(load_runs(spark, data_dir))


def unused_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns that are read but never used."""
    return usage.unused_source_columns(load_runs(spark, data_dir))


def join_key_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of source columns used as join keys."""
    return usage.join_key_usage(load_runs(spark, data_dir))


def lineage_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the written columns per job that can be traced to a source file."""
    return usage.lineage_coverage(load_runs(spark, data_dir))


def plan_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plan's defects and quarantine invalid plans in a scratch folder."""
    quarantine_path = scratch_folder(spark, "quarantined-plans")
    return validation.validate_plans(load_runs(spark, data_dir), quarantine_path)
