"""Sidecars: the latest plan and event of each dataset, as a JSON file in the dataset's folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletrace.functions.json_text import parse_json_strict
from tabletrace.functions.paths import path_to_dataset, has_parent_segment
from tabletrace.functions.times import epoch_millis
from tabletrace.operators.columns import (
    with_columns_evaluated_once,
    grouped,
    last_per_key,
)
from tabletrace.operators.joins import prepare_join_side
from tabletrace.plans.documents import output_source_sql
from tabletrace.recorders.pairing import classify_messages
from tabletrace.recorders.stored import SIDECAR_NAME, parse_archive_entries
from tabletrace.scratch import reliable_checkpoint
from tabletrace.sources.filesystem import qualify_path, require_path, task_filesystem
from tabletrace.sources.text_files import write_whole_files

_SIDECAR_SCHEMA = """STRUCT<
    executionPlan: STRUCT<operations: STRUCT<write: STRUCT<outputSource: STRING>>>,
    executionEvent: STRUCT<timestamp: BIGINT>>"""

# File systems limit each path segment to 255 bytes.
_MAX_NAME_BYTES = 255


def write_sidecars(
    messages: DataFrame,
    root: str,
    name: str = SIDECAR_NAME,
    reject_path: str | None = None,
) -> DataFrame:
    """Write each dataset's latest confirmed plan and its event to `<dataset>/<name>`.

    Paths come from the plans and are untrusted, so no sidecar is written outside `root`; see
    `relative_sidecar_folder`. Rejected events, paths with a `..` segment and sidecars that conflict
    with another file go to `reject_path` (by default a hidden folder in `root`) with a `reason`.
    Returns `(sidecar_path, application_id, seq, plan_id)` for each sidecar written.
    """
    root = require_path(root, "sidecar root").rstrip("/")
    task_filesystem(messages.sparkSession, root)
    if not name.startswith(("_", ".")) or {"", ".", ".."} & set(name.split("/")):
        raise ValueError(
            f"A sidecar name is a relative path that starts with '_' or '.': {name!r}"
        )
    messages_with_output = with_columns_evaluated_once(
        messages,
        output_source=f"IF(kind = 'plan', {output_source_sql('payload_json')}, NULL)",
    )
    reject_reason_sql = f"""CASE
        WHEN verdict != 'paired' THEN verdict
        WHEN dataset IS NULL THEN 'unreadable_plan'
        WHEN {has_parent_segment("dataset")} THEN 'refused_path' END"""
    events = reliable_checkpoint(
        classify_messages(messages_with_output, "sent_at", "output_source")
        .where("kind = 'event'")
        .selectExpr(
            "application_id",
            "seq",
            "plan_id",
            "plan_seq",
            "sent_at",
            f"IF(verdict = 'paired', {path_to_dataset('last_plan.output_source')}, NULL) AS dataset",
            f"{reject_reason_sql} AS reason",
        )
    )
    suffix = F.lit(f"/{name}")
    folder = relative_sidecar_folder(
        "dataset", [qualify_path(messages.sparkSession, root), root]
    )
    latest_events = last_per_key(
        events.where("reason IS NULL"),
        ["dataset"],
        ["sent_at", "seq", "application_id"],
    )
    latest_events = prepare_join_side(
        latest_events.withColumn("relative_path", F.concat(folder, suffix))
    )
    # Reject datasets at or under a sidecar path, so the outcome does not depend on write order.
    is_within_sidecar = F.col("relative_path").contains(f"/{name}/")
    blocked_paths = write_whole_files(
        _serialize_sidecars(latest_events.where(~is_within_sidecar), messages), root
    )
    conflicts = latest_events.join(blocked_paths, "relative_path").unionByName(
        latest_events.where(is_within_sidecar)
    )
    rejects = conflicts.drop("relative_path").withColumn(
        "reason", F.lit("clashing_path")
    )
    rejects.unionByName(events.where("reason IS NOT NULL")).write.parquet(
        reject_path or f"{root}/_rejected/events", mode="overwrite"
    )
    written = latest_events.where(~is_within_sidecar).join(
        blocked_paths, "relative_path", "left_anti"
    )
    return written.select(
        F.concat("dataset", suffix).alias("sidecar_path"),
        "application_id",
        "seq",
        "plan_id",
    )


def relative_sidecar_folder(dataset_column: str, root_aliases: list[str]) -> Column:
    """Return the folder for a dataset's sidecar, relative to the root.

    Datasets under the root use their own folder. Others are mirrored: `s3://lake/sales` becomes
    `s3@lake/sales`, `/data/sales` becomes `@/data/sales` and `sales` becomes `@sales`. Characters
    and segments that could cause a folder collision or be mistaken for a sidecar are escaped.
    """
    escaped_sql = dataset_column
    for char in "%@\0":
        escaped_sql = f"replace({escaped_sql}, chr({ord(char)}), '%{ord(char):02X}')"
    prefixed_sql = (
        f"regexp_replace({escaped_sql}, '^(?:([A-Za-z][A-Za-z0-9+.-]*)://)?', '$1@')"
    )
    mirrored_sql = f"""array_join(transform(split(replace({prefixed_sql}, ':', '%3A'), '/'), segment -> CASE
        WHEN segment = '' OR left(segment, 1) IN ('_', '.') THEN concat('%', segment)
        WHEN octet_length(segment) > {_MAX_NAME_BYTES} THEN concat('%-', sha2(segment, 256))
        ELSE segment END), '/')"""
    folder = F.expr(mirrored_sql)
    for root in root_aliases:
        is_under_root = F.col(dataset_column).startswith(f"{root}/")
        folder = F.when(
            is_under_root, F.expr(f"substring({dataset_column}, {len(root) + 2})")
        ).otherwise(folder)
    return folder


def audit_sidecars(files: DataFrame, name: str = SIDECAR_NAME) -> DataFrame:
    """Return `(file_path, dataset, archived_ts, status)` for each sidecar in `files`.

    The status is `unreadable` if the plan cannot be parsed, `misplaced` if it writes to another
    folder, `unverified` if a timestamp is missing, `stale` if an archive contains a later write,
    and `current` otherwise.
    """
    sidecars = with_columns_evaluated_once(
        files.where(F.col("file_path").endswith(f"/{name}")),
        content=parse_json_strict("file_text", _SIDECAR_SCHEMA),
    ).selectExpr(
        "file_path",
        f"left(file_path, length(file_path) - {len(name) + 1}) AS dataset",
        f"{path_to_dataset('content.executionPlan.operations.write.outputSource')} AS described",
        "content.executionEvent.timestamp AS event_millis",
    )
    archived_writes = parse_archive_entries(files).selectExpr(
        f"{path_to_dataset('target_dataset')} AS dataset", "run_ts"
    )
    latest_writes = grouped(archived_writes, ["dataset"], archived_ts="max(run_ts)")
    status_sql = f"""CASE
        WHEN described IS NULL THEN 'unreadable'
        WHEN described != dataset THEN 'misplaced'
        WHEN archived_ts IS NULL OR event_millis IS NULL THEN 'unverified'
        WHEN {epoch_millis("archived_ts")} > event_millis THEN 'stale'
        ELSE 'current' END"""
    return sidecars.join(latest_writes, "dataset", "left").selectExpr(
        "file_path", "dataset", "archived_ts", f"{status_sql} AS status"
    )


def _serialize_sidecars(latest_events: DataFrame, messages: DataFrame) -> DataFrame:
    """Return `(relative_path, file_text)`, encoding events that are not JSON objects as strings."""
    message_keys = latest_events.selectExpr(
        "relative_path", "application_id", "explode(array(plan_seq, seq)) AS seq"
    )
    payloads = grouped(
        messages.join(message_keys, ["application_id", "seq"]),
        ["relative_path"],
        plan_json="first(payload_json) FILTER (WHERE kind = 'plan')",
        event_json="first(payload_json) FILTER (WHERE kind = 'event')",
    )
    event_field_sql = f"""IF(
        {parse_json_strict("event_json", "STRUCT<planId: STRING>")} IS NOT NULL,
        concat('"executionEvent":', event_json, '}}'),
        substring(to_json(map('executionEvent', event_json)), 2))"""
    file_text_sql = (
        f"""concat('{{"executionPlan":', plan_json, ',', {event_field_sql})"""
    )
    return payloads.selectExpr("relative_path", f"{file_text_sql} AS file_text")
