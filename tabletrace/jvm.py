"""Wrappers for Spark APIs that are only available on the JVM.

No other module accesses PySpark's private handles, so check this one after a Spark upgrade.
"""

from __future__ import annotations

import json
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def items(sequence: JavaObject) -> list[JavaObject]:
    """Convert a Scala sequence to a Python list."""
    return [sequence.apply(index) for index in range(sequence.size())]


def get_logical_plan(df: DataFrame) -> JavaObject:
    """Return the analysed logical plan of `df`."""
    return df._jdf.queryExecution().analyzed()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The setting `spark.sql.autoBroadcastJoinThreshold` in bytes."""
    return spark._jconf.autoBroadcastJoinThreshold()


def get_observed_metrics(df: DataFrame, name: str) -> dict[str, Any]:
    """Return the metrics that `observe(name, ...)` collected while `df` was computed.

    PySpark's `Observation` waits for a listener event, which a busy cluster may drop.
    """
    return json.loads(df._jdf.queryExecution().observedMetrics().apply(name).json())


def drop_size_estimate(checkpoint_df: DataFrame) -> DataFrame:
    """Drop a checkpoint's size estimate so Spark picks join strategies from runtime statistics.

    A checkpoint inherits the size estimate of its plan. That estimate ignores exploded arrays,
    which risks an oversized broadcast. It is also squared by every self-join, so planning an
    iterative job ends up multiplying numbers with millions of digits.
    """
    spark = checkpoint_df.sparkSession
    plan = get_logical_plan(checkpoint_df)
    jdf = spark._jsparkSession.internalCreateDataFrame(plan.rdd(), plan.schema(), False)
    return DataFrame(jdf, spark)


def release_shuffles(df: DataFrame) -> None:
    """Free a materialised DataFrame's shuffle files without waiting for garbage collection."""
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)


def get_hadoop_setting(spark: SparkSession, key: str) -> str | None:
    """Return a value from the session's Hadoop configuration."""
    return spark._jsparkSession.sessionState().newHadoopConf().get(key)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
