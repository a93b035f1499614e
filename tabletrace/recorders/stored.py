"""Parse the three recorder output formats into a single table of plans.

- An *archive* is a list of `{lineage, application, applicationId, timestamp, runDate}`.
- A *sidecar* is `{executionPlan, executionEvent}`, stored alongside the dataset it describes.
- A *snapshot* is a plan with no envelope.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from io import BufferedReader
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from tabletrace.functions.json_text import parse_json_strict, split_entries
from tabletrace.functions.times import parse_recorded_time
from tabletrace.operators.columns import with_columns_evaluated_once
from tabletrace.sources.text_files import METADATA_FILE_PATTERNS, list_files, read_files

# Spark's readers skip folders whose names start with `_`, so a sidecar is never read as data.
SIDECAR_NAME = "_lineage/lineage.json"

# Non-JSON files above this size are rejected as data files, recording the path but not the content.
_MAX_QUOTED_BYTES = 1 << 20

ENTRY_COLUMNS = (
    "file_path",
    "entry_no",
    "shape",
    "plan_id",
    "target_dataset",
    "application",
    "application_id",
    "run_ts",
)

# Schemas for an entry's envelope fields (as strings) and the id and target of any plan it contains.
_ENVELOPE_SCHEMA = """STRUCT<lineage: STRING, executionPlan: STRING,
    application: STRING, applicationId: STRING, timestamp: STRING>"""
_PLAN_HEADER_FIELDS = (
    "id: STRING, operations: STRUCT<write: STRUCT<outputSource: STRING>>"
)
_PLAN_HEADERS_SCHEMA = f"STRUCT<lineage: STRUCT<{_PLAN_HEADER_FIELDS}>, executionPlan: STRUCT<{_PLAN_HEADER_FIELDS}>, {_PLAN_HEADER_FIELDS}>"


def read_stored_files(
    spark: SparkSession,
    folder: str,
    ignore_patterns: Sequence[str] = METADATA_FILE_PATTERNS,
) -> DataFrame:
    """Return `(file_path, modified_at, file_text)` for each non-ignored file under `folder`.

    This library's archive and snapshot recorders write JSON Lines files with one run per line.
    These are detected by content, and each line is treated as a file with `#<line>` appended to
    its path. Files without a plan are also returned, so `parse_stored_entries` can reject them.
    """
    return read_listed_files(list_files(spark, folder, ignore_patterns), folder)


def read_listed_files(listing: DataFrame, folder: str) -> DataFrame:
    """Read a subset of the files returned by `list_files`. See `read_stored_files`."""
    return read_files(listing, folder, _read_file_texts)


def parse_stored_entries(files: DataFrame) -> DataFrame:
    """Parse files into one row per entry, with `ENTRY_COLUMNS`, `modified_at` and the entry's text.

    Entries with a parseable plan have the full plan in `plan_json`. All others have `shape` set to
    `rejected`, null parsed fields, and their raw content in `rejected_text`.
    """
    entries = files.selectExpr(
        "file_path",
        "modified_at",
        f"posexplode({split_entries('file_text')}) AS (entry_no, entry)",
    )
    entries = with_columns_evaluated_once(
        entries,
        members=parse_json_strict("entry", _ENVELOPE_SCHEMA),
        heads=parse_json_strict("entry", _PLAN_HEADERS_SCHEMA),
    )
    header_sql = _case_by_shape_sql(
        "heads.lineage", "heads.executionPlan", "struct(heads.id, heads.operations)"
    )
    shape_sql = _case_by_shape_sql("'archive'", "'sidecar'", "'snapshot'")
    plan_sql = _case_by_shape_sql("members.lineage", "members.executionPlan", "entry")
    entries = entries.selectExpr(
        "*",
        f"({header_sql}).operations.write.outputSource AS target_dataset",
        f"IF(target_dataset IS NULL, 'rejected', {shape_sql}) AS shape",
        "IF(shape = 'archive', members, NULL) AS stamps",
    )
    return entries.selectExpr(
        "file_path",
        "entry_no",
        "shape",
        f"IF(shape = 'rejected', NULL, ({header_sql}).id) AS plan_id",
        "target_dataset",
        "stamps.application",
        "stamps.applicationId AS application_id",
        f"{parse_recorded_time('stamps.timestamp')} AS run_ts",
        "modified_at",
        f"IF(shape = 'rejected', NULL, {plan_sql}) AS plan_json",
        "IF(shape = 'rejected', entry, NULL) AS rejected_text",
    )


def parse_archive_entries(files: DataFrame) -> DataFrame:
    """Return only the archived runs from `parse_stored_entries`."""
    return (
        parse_stored_entries(files)
        .where("shape = 'archive'")
        .drop("shape", "rejected_text")
    )


def get_rejected_entries(entries: DataFrame) -> DataFrame:
    """Return `(file_path, entry_no, rejected_text)` for rows rejected by `parse_stored_entries`."""
    return entries.where("shape = 'rejected'").select(
        "file_path", "entry_no", "rejected_text"
    )


def load_stored_files(files: DataFrame, table_path: str) -> DataFrame:
    """Write the output of `parse_stored_entries` to a table partitioned by `shape`, and return it.

    This isolates rejected entries in the `shape=rejected` partition and parses each file only once.
    """
    entries = parse_stored_entries(files)
    entries.write.parquet(table_path, mode="overwrite", partitionBy="shape")
    return files.sparkSession.read.schema(entries.schema).parquet(table_path)


def _read_file_texts(
    stream: BufferedReader, size: int
) -> Iterator[tuple[str, str | None]]:
    is_large = size > _MAX_QUOTED_BYTES
    if (
        is_large
        and stream.peek().decode("utf-8-sig", "replace").lstrip()[:1] not in "[{"
    ):
        yield "", None
        return
    first_line = stream.readline()
    fields = _parse_json_object(first_line)
    if {"archiveKey", "lineage"} <= fields.keys() or {
        "application_id",
        "seq",
    } <= fields.keys():
        for line_number, line in enumerate(chain([first_line], stream), start=1):
            if line.strip():
                plan = (
                    None
                    if "archiveKey" in fields
                    else _parse_json_object(line).get("plan_json")
                )
                yield f"#{line_number}", (
                    plan if isinstance(plan, str) else _decode_utf8(line.rstrip())
                )
    elif is_large and fields and stream.peek().strip():
        yield "", None
    else:
        yield "", _decode_utf8(first_line + stream.read())


def _parse_json_object(line: bytes) -> dict:
    """Parse a line as a single JSON object, returning an empty dict if it is not one."""
    try:
        value = json.loads(_decode_utf8(line))
    except (ValueError, RecursionError):
        return {}
    return value if isinstance(value, dict) else {}


def _decode_utf8(content: bytes) -> str:
    return content.decode("utf-8-sig", "replace")


def _case_by_shape_sql(archive_sql: str, sidecar_sql: str, snapshot_sql: str) -> str:
    return f"""CASE
        WHEN members.lineage IS NOT NULL THEN {archive_sql}
        WHEN members.executionPlan IS NOT NULL THEN {sidecar_sql}
        ELSE {snapshot_sql} END"""
