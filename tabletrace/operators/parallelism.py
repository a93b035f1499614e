"""Repartitioning helpers for compute-heavy work on small inputs and for partitioned writes."""

from __future__ import annotations

from pyspark.sql import DataFrame


def shuffle_partitions(df: DataFrame) -> int:
    """Return the shuffle partition count configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_fixed(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to a fixed count that AQE will not coalesce, using round-robin if no keys."""
    return df.repartition(shuffle_partitions(df), *keys)


def repartition_for_write(df: DataFrame, partition_column: str) -> DataFrame:
    """Rebalance for a partitioned write, producing one file per partition unless it is large."""
    return df.hint("rebalance", partition_column)
