"""Spark session setup for the CLI."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

# These settings do not affect results; the library also works with an externally created session.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Text is highly compressible, so even a table of a few megabytes benefits from more partitions.
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Let Spark clean up checkpoints from completed iterations.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative jobs plan many small queries, so cache generated code and keep explain output short.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    app_name: str = "tabletrace",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the value passed to `spark-submit`."""
    conf = SparkConf().setAppName(app_name)
    conf.setAll(list({**DEFAULT_SETTINGS, **(settings or {})}.items()))
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()
