"""Archive of deduplicated runs with their application and timestamp metadata.

Runs are stored as JSON Lines, partitioned by run date, with multiple runs per file. Each record
includes an *archive key*: the path the run would have if it were stored as a separate file.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletrace.functions.arrays import let
from tabletrace.functions.json_text import remove_line_breaks
from tabletrace.functions.paths import path_to_dataset
from tabletrace.functions.times import (
    format_day,
    epoch_micros,
    format_file_timestamp,
    format_timestamp_millis,
)
from tabletrace.operators.columns import with_columns_evaluated_once, grouped
from tabletrace.operators.joins import prepare_join_side
from tabletrace.plans.documents import output_source_sql
from tabletrace.scratch import checkpointed_with
from tabletrace.sources.filesystem import require_path
from tabletrace.sources.partitioned import PartitionedTable

# Fields of an archive record, excluding the plan: JSON name -> (column, type).
_ARCHIVE_FIELDS = {
    "planId": ("plan_id", "STRING"),
    "application": ("application", "STRING"),
    "applicationId": ("application_id", "STRING"),
    "appName": ("app_name", "STRING"),
    "timestamp": ("run_timestamp", "STRING"),
    "epochMicros": ("epoch_micros", "BIGINT"),
    "runDate": ("run_date", "STRING"),
    "archiveKey": ("archive_key", "STRING"),
    "dataset": ("dataset", "STRING"),
    "unreadableText": ("unreadable_text", "STRING"),
}
# The plan is the last field, so the other fields can be read without parsing it.
_PLAN_FIELD_PREFIX = ',"lineage":'


def with_run_metadata(runs: DataFrame) -> DataFrame:
    """Add `run_timestamp` and `run_date`, and default a blank `application` to its id."""
    return runs.withColumns(
        {
            "application": F.expr(
                "IF(trim(application) != '', application, application_id)"
            ),
            "run_timestamp": F.expr(format_timestamp_millis("ts")),
            "run_date": F.expr(format_day("ts")),
        }
    )


def with_archive_key(runs: DataFrame, key_folder: str) -> DataFrame:
    """Add `archive_key`: `<key_folder>/<job name without spaces>_<application id>_<time>.json`."""
    prefix = require_path(key_folder, "archive folder").removesuffix("/") + "/"
    name_sql = f"concat_ws('_', replace(app_name, ' ', ''), application_id, {format_file_timestamp('ts')})"
    return runs.withColumn(
        "archive_key", F.concat(F.lit(prefix), F.expr(name_sql), F.lit(".json"))
    )


def archive_runs(runs: DataFrame, folder: str, key_folder: str | None = None) -> None:
    """Append `runs` to the archive in `folder`, skipping any that are already archived.

    Archive keys are prefixed with `key_folder`, which defaults to `folder`. An unparseable plan is
    stored as a string in `unreadableText` so that it cannot corrupt the enclosing JSON record.
    """
    table = _table(runs.sparkSession, folder)
    table.recover()
    new_runs = with_run_metadata(runs).dropDuplicates(["plan_id"])
    if table.exists():
        # Duplicate runs share a timestamp, so only this batch's date partitions need checking.
        run_dates = table.partitions_of(with_run_metadata(runs))
        new_runs = new_runs.join(
            _parse_json_lines(table.read(run_dates)), "plan_id", "left_anti"
        )
    table.append(_to_json_lines(with_archive_key(new_runs, key_folder or folder)))


def read_archive(
    spark: SparkSession, folder: str, run_dates: Collection[str] | None = None
) -> DataFrame:
    """Read archived runs with their metadata and `plan_json`, pruning partitions by `run_dates`."""
    return _parse_json_lines(_table(spark, folder).read(run_dates)).drop("value")


def prune_archive(spark: SparkSession, folder: str, retention: timedelta) -> DataFrame:
    """Delete expired runs from the archive and return `(plan_id, dataset, verdict)` for all runs.

    A run is `recent` if it is within `retention` of the latest run, regardless of wall-clock time.
    An older run is `current` if it is the latest write to its dataset, and `expired` otherwise.
    Only partitions with expired runs are rewritten; their remaining records are copied verbatim.
    """
    if retention < timedelta(0):
        raise ValueError("The retention period must not be negative.")
    table = _table(spark, folder)
    table.recover()
    runs = _parse_json_lines(table.read()).select(
        "plan_id", "dataset", "epoch_micros", "run_date"
    )
    runs, metrics = checkpointed_with(runs, newest="coalesce(max(epoch_micros), 0)")
    cutoff = metrics["newest"] - retention // timedelta(microseconds=1)
    latest_writes = grouped(
        runs.where("dataset IS NOT NULL"),
        ["dataset"],
        last="max(struct(epoch_micros, plan_id))",
    )
    current_runs = latest_writes.where(f"last.epoch_micros < {cutoff}").selectExpr(
        "last.plan_id", "'current' AS standing"
    )
    verdicts = runs.join(prepare_join_side(current_runs), "plan_id", "left").selectExpr(
        "*",
        f"IF(epoch_micros >= {cutoff}, 'recent', coalesce(standing, 'expired')) AS verdict",
    )
    expired = prepare_join_side(
        verdicts.where("verdict = 'expired'").select("plan_id", "run_date")
    )
    affected_dates = table.partitions_of(expired)
    if affected_dates:
        retained = _parse_json_lines(table.read(affected_dates)).join(
            expired.select("plan_id"), "plan_id", "left_anti"
        )
        # A blank line (skipped by JSON readers) makes Spark overwrite fully expired partitions.
        blank_lines = expired.selectExpr("'' AS value", "run_date").distinct()
        table.replace_partitions(
            retained.select("value", "run_date").union(blank_lines)
        )
    return verdicts.select("plan_id", "dataset", "verdict")


def _table(spark: SparkSession, folder: str) -> PartitionedTable:
    folder = require_path(folder, "archive folder")
    return PartitionedTable(
        spark, folder, "value STRING, run_date STRING", "run_date", "text"
    )


def _to_json_lines(runs: DataFrame) -> DataFrame:
    """Serialize runs with metadata and archive keys to JSON Lines as `(value, run_date)`."""
    runs = with_columns_evaluated_once(
        runs, output_source=output_source_sql("plan_json")
    ).selectExpr(
        "*",
        f"{epoch_micros('ts')} AS epoch_micros",
        f"{path_to_dataset('output_source')} AS dataset",
        "IF(output_source IS NULL, plan_json, NULL) AS unreadable_text",
    )
    fields_sql = ", ".join(
        f"'{field}', {column}" for field, (column, _) in _ARCHIVE_FIELDS.items()
    )
    prefix_sql = let(
        "json", f"to_json(named_struct({fields_sql}))", "left(json, length(json) - 1)"
    )
    plan_sql = f"IF(output_source IS NULL, 'null', {remove_line_breaks('plan_json')})"
    record_sql = f"concat({prefix_sql}, '{_PLAN_FIELD_PREFIX}', {plan_sql}, '}}')"
    return runs.selectExpr(f"{record_sql} AS value", "run_date")


def _parse_json_lines(lines: DataFrame) -> DataFrame:
    """Parse archive lines into one column per field, keeping the raw line in `value`."""
    schema = ", ".join(
        f"{field} {sql_type}" for field, (_, sql_type) in _ARCHIVE_FIELDS.items()
    )
    prefix_sql = f"substring_index(value, '{_PLAN_FIELD_PREFIX}', 1)"
    records = with_columns_evaluated_once(
        lines.where("value != ''"),
        stamps=f"from_json(concat({prefix_sql}, '}}'), '{schema}')",
    )
    columns = (
        f"stamps.{field} AS {column}" for field, (column, _) in _ARCHIVE_FIELDS.items()
    )
    plan_sql = "from_json(value, 'lineage STRING').lineage AS plan_json"
    return records.selectExpr("value", *columns, plan_sql)
