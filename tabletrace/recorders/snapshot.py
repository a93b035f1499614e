"""Snapshot of the latest plan sent by each application."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabletrace.operators.columns import last_per_key
from tabletrace.sources.filesystem import require_path

SNAPSHOT_SCHEMA = "application_id STRING, seq BIGINT, plan_id STRING, plan_json STRING"


def get_latest_plans(messages: DataFrame) -> DataFrame:
    """Return the plan with the highest `seq` per application, without validating its payload."""
    plans = messages.where("kind = 'plan'").selectExpr(
        "application_id", "seq", "plan_id", "payload_json AS plan_json"
    )
    return last_per_key(plans, ["application_id"], ["seq"])


def write_snapshot(messages: DataFrame, path: str) -> None:
    """Overwrite the JSON Lines snapshot at `path`. Plans are stored verbatim as strings."""
    path = require_path(path, "snapshot path")
    get_latest_plans(messages).write.json(path, mode="overwrite", encoding="UTF-8")


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read a snapshot written by `write_snapshot`."""
    return spark.read.schema(SNAPSHOT_SCHEMA).json(path)
