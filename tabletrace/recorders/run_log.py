"""Tables built from archived runs: an append-only log and a compacted, deduplicated table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tabletrace.functions.times import format_day
from tabletrace.operators.columns import grouped
from tabletrace.operators.ordered import with_row_number
from tabletrace.operators.parallelism import repartition_for_write
from tabletrace.plans.documents import parse_readable_plans
from tabletrace.recorders.stored import parse_archive_entries
from tabletrace.sources.filesystem import exists, require_path

_LOG_SCHEMA = (
    "log_pos BIGINT, origin STRING, plan_id STRING, application_id STRING, run_ts TIMESTAMP_NTZ, "
    "application STRING, plan_json STRING"
)
_COMPACT_SCHEMA = (
    "plan_id STRING, application_id STRING, run_ts TIMESTAMP_NTZ, application STRING, "
    "target_dataset STRING, file_path STRING, n_copies BIGINT, plan_json STRING, run_date STRING"
)


def append_stored_files(files: DataFrame, log_path: str) -> None:
    """Append the archived runs in stored files to the log, in the order they were stored."""
    entries = parse_archive_entries(files).selectExpr("*", "'stored' AS origin")
    _append_entries(entries, ["modified_at", "file_path", "entry_no"], log_path)


def append_runs(runs: DataFrame, log_path: str) -> None:
    """Append runs with parseable plans to the log in arrival order, without deduplicating."""
    entries = parse_readable_plans(runs).selectExpr(
        "*", "'appended' AS origin", "ts AS run_ts"
    )
    _append_entries(entries, ["arrived_at", "plan_id"], log_path)


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    """Read the run log. `log_pos` is a gapless sequence number starting at 1."""
    return spark.read.schema(_LOG_SCHEMA).parquet(log_path)


def compact_archive(files: DataFrame, table_path: str) -> DataFrame:
    """Compact archived runs into a Parquet table partitioned by run date, and return it.

    Entries are deduplicated on plan id, application id and timestamp, keeping the first by file
    path and position. `n_copies` is the count before deduplication. Source files are not modified.
    """
    table_path = require_path(table_path, "table path")
    record_sql = "struct(application, target_dataset, file_path, plan_json)"
    runs = grouped(
        parse_archive_entries(files),
        ["plan_id", "application_id", "run_ts"],
        kept=f"min_by({record_sql}, struct(file_path, entry_no))",
        n_copies="count(1)",
    ).selectExpr("* EXCEPT (kept)", "kept.*", f"{format_day('run_ts')} AS run_date")
    repartition_for_write(runs, "run_date").write.parquet(
        table_path, mode="overwrite", partitionBy="run_date"
    )
    return files.sparkSession.read.schema(_COMPACT_SCHEMA).parquet(table_path)


def _append_entries(entries: DataFrame, order: Sequence[str], log_path: str) -> None:
    spark = entries.sparkSession
    log_path = require_path(log_path, "log path")
    existing_count = read_log(spark, log_path).count() if exists(spark, log_path) else 0
    columns = [
        "origin",
        "plan_id",
        "application_id",
        "run_ts",
        "application",
        "plan_json",
    ]
    projected = entries.select(*dict.fromkeys([*columns, *order]))
    numbered = with_row_number(projected, order, "log_pos", first=existing_count + 1)
    numbered.select("log_pos", *columns).write.parquet(log_path, mode="append")
