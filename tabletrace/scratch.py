"""Keep intermediate results in shared cluster storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletrace.jvm import get_observed_metrics, release_shuffles, drop_size_estimate

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="tabletrace-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def reliable_checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to reliable storage and return the checkpointed DataFrame."""
    shared_folder(rows.sparkSession)
    return drop_size_estimate(rows.checkpoint())


def checkpoint_and_clean_shuffles(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` and immediately delete its upstream shuffle files to free disk space."""
    checkpointed = reliable_checkpoint(rows)
    release_shuffles(rows)
    return checkpointed


def checkpointed_with(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `rows` and evaluate SQL aggregates over them in the same pass."""
    metrics = (F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    observed = rows.observe("checkpoint", *metrics)
    return reliable_checkpoint(observed), get_observed_metrics(observed, "checkpoint")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse across writes. Lost partitions are recomputed from the source."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
