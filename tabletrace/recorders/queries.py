"""Queries that run the recorders on a folder of Parquet tables and write to scratch folders."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tabletrace.plans.direct import column_lineage
from tabletrace.recorders import (
    archive,
    pairing,
    report,
    run_log,
    sidecars,
    snapshot,
    stored,
)
from tabletrace.scratch import reliable_checkpoint, scratch_folder
from tabletrace.sources.tables import load_runs, load_table


def plan_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored archive, snapshot and sidecar entry with its format (`shape`)."""
    table = stored.load_stored_files(
        _load_lineage_files(spark, data_dir), scratch_folder(spark, "stored-plans")
    )
    return table.select(*stored.ENTRY_COLUMNS)


def lineage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the text report for all runs and return each line with its plan id and position."""
    lines = reliable_checkpoint(
        report.format_report_lines(column_lineage(load_runs(spark, data_dir)))
    )
    report.write_report_lines(lines, scratch_folder(spark, "report"))
    return lines


def lineage_report_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the CSV report for all stored files and return its rows."""
    path = scratch_folder(spark, "csv-report")
    report.write_csv_report(_load_lineage_files(spark, data_dir), path)
    return report.read_csv_report(spark, path)


def run_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the application and timestamp metadata for each run."""
    runs = archive.with_run_metadata(load_table(spark, data_dir, "plan_runs"))
    columns = ("plan_id", "application", "application_id", "run_timestamp", "run_date")
    return runs.select(*columns).distinct()


def archive_key(
    spark: SparkSession, data_dir: str, key_folder: str = "logs"
) -> DataFrame:
    """Return the archive key for each run."""
    runs = archive.with_archive_key(
        load_table(spark, data_dir, "plan_runs"), key_folder
    )
    return runs.select("plan_id", "archive_key").distinct()


def run_archive_sink(
    spark: SparkSession, data_dir: str, key_folder: str = "logs"
) -> DataFrame:
    """Archive all runs and read their metadata back from the archive."""
    folder = scratch_folder(spark, "archive")
    archive.archive_runs(load_runs(spark, data_dir), folder, key_folder)
    return archive.read_archive(spark, folder).select(
        "plan_id",
        "application",
        "application_id",
        "run_timestamp",
        "run_date",
        "archive_key",
    )


def archive_retention(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Archive all runs, prune the archive, and return each run's retention verdict."""
    folder = scratch_folder(spark, "archive")
    archive.archive_runs(load_runs(spark, data_dir), folder)
    return archive.prune_archive(spark, folder, timedelta(days=days))


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the stored archive files into one table and return the deduplicated runs."""
    table = run_log.compact_archive(
        _load_lineage_files(spark, data_dir), scratch_folder(spark, "compacted")
    )
    return table.select(
        "plan_id",
        "application_id",
        "run_ts",
        "run_date",
        "application",
        "target_dataset",
        "file_path",
        "n_copies",
    )


def run_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the run log from the stored archives, append newly recorded runs, and return it."""
    path = scratch_folder(spark, "run-log")
    run_log.append_stored_files(_load_lineage_files(spark, data_dir), path)
    run_log.append_runs(load_runs(spark, data_dir), path)
    return run_log.read_log(spark, path).drop("application", "plan_json")


def latest_plan_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a snapshot of each application's latest plan and return its rows."""
    path = scratch_folder(spark, "snapshot")
    snapshot.write_snapshot(load_table(spark, data_dir, "recorder_messages"), path)
    return snapshot.read_snapshot(spark, path)


def plan_event_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write matched pairs and rejected events, and return the verdicts from both outputs."""
    folder = scratch_folder(spark, "pairing")
    output_paths = (f"{folder}/pairs", f"{folder}/rejected")
    pairing.write_pairs_and_rejects(
        load_table(spark, data_dir, "recorder_messages"), *output_paths
    )
    return spark.read.schema(pairing.VERDICT_SCHEMA).parquet(*output_paths)


def lineage_sidecar_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sidecar for every dataset and return each sidecar's source event."""
    messages = load_table(spark, data_dir, "recorder_messages")
    return sidecars.write_sidecars(messages, scratch_folder(spark, "sidecars"))


def sidecar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each stored sidecar describes the latest archived write to its folder."""
    return sidecars.audit_sidecars(_load_lineage_files(spark, data_dir))


def _load_lineage_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "lineage_files")
