"""Lineage report mapping each output column to its source column and file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabletrace.operators.parallelism import repartition_fixed
from tabletrace.plans.direct import with_lineage
from tabletrace.recorders.stored import (
    read_stored_files,
    get_rejected_entries,
    parse_stored_entries,
)
from tabletrace.scratch import cached
from tabletrace.sources.csv_files import RECORD_DELIMITER, read_csv_columns, write_csv
from tabletrace.sources.filesystem import require_path

# Fields of a report line, and the placeholder for unknown values.
REPORT_FIELDS = ("source_column", "source_dataset", "target_column", "target_dataset")
UNKNOWN = "-1"


def format_report_lines(lineage: DataFrame) -> DataFrame:
    """Format column lineage rows as `(plan_id, pos, line)`. Fields are not quoted."""
    fields_sql = ", ".join(f"coalesce({name}, '{UNKNOWN}')" for name in REPORT_FIELDS)
    return lineage.selectExpr("plan_id", "pos", f"concat_ws(',', {fields_sql}) AS line")


def write_report_lines(
    lines: DataFrame, report_path: str, mode: str = "overwrite"
) -> None:
    """Write the lines as UTF-8 text, overwriting the `report_path` folder by default."""
    lines.select("line").write.mode(mode).text(require_path(report_path, "report path"))


def run_report_job(
    spark: SparkSession,
    input_folder: str,
    report_path: str,
    reject_path: str | None = None,
) -> None:
    """Write a CSV lineage report for all plans under `input_folder`. See `write_csv_report`."""
    report_path = require_path(report_path, "report path")
    write_csv_report(read_stored_files(spark, input_folder), report_path, reject_path)


def write_csv_report(
    files: DataFrame, report_path: str, reject_path: str | None = None
) -> None:
    """Write the distinct `(plan_id, *REPORT_FIELDS)` rows from stored files as headerless CSV.

    Unparseable files and entries go to `reject_path`, by default a hidden folder in `report_path`.
    """
    report_path = require_path(report_path, "report path")
    # Repartition: a file may hold many plans, and resolving lineage costs far more than a shuffle.
    resolved = with_lineage(repartition_fixed(parse_stored_entries(files))).select(
        "file_path", "entry_no", "shape", "rejected_text", "plan_id", "lineage"
    )
    with cached(resolved):
        rows = resolved.selectExpr("plan_id", "inline(lineage)").select(
            "plan_id", *REPORT_FIELDS
        )
        write_csv(rows.fillna(UNKNOWN).distinct(), report_path)
        get_rejected_entries(resolved).write.parquet(
            reject_path or f"{report_path}/_rejected/entries", mode="overwrite"
        )


def read_csv_report(spark: SparkSession, report_path: str) -> DataFrame:
    """Read a CSV report. Reports contain no nulls, so empty fields are read as empty strings."""
    columns = dict.fromkeys(("plan_id", *REPORT_FIELDS), "string")
    return read_csv_columns(
        spark, report_path, columns, record_end=RECORD_DELIMITER
    ).fillna("")
