"""Partitioned Parquet or JSON tables with partition-level updates."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tabletrace.operators.parallelism import repartition_for_write
from tabletrace.scratch import checkpointed_with
from tabletrace.sources.filesystem import (
    is_flag_set,
    glob_exists,
    require_path,
    set_flag,
)


@dataclass(frozen=True)
class PartitionedTable:
    """A single-writer partitioned table. Partition values must not contain special characters.

    Spark's dynamic partition overwrite is not atomic, so a failure during commit can lose
    partitions. New data is therefore written to a hidden staging directory first, and an
    interrupted overwrite is replayed from there before the next update.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_column: str
    file_format: str = "parquet"

    def __post_init__(self) -> None:
        require_path(self.path, "table path")

    def exists(self) -> bool:
        """Return whether the table has any partitions."""
        return glob_exists(self.spark, f"{self.path}/{self.partition_column}=*")

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the given partitions (all by default). The result is empty if none exist."""
        value_glob = (
            "*" if partitions is None else "{" + ",".join(map(str, partitions)) + "}"
        )
        path_glob = f"{self.path}/{self.partition_column}={value_glob}"
        reader = self.spark.read.schema(self.schema)
        if not glob_exists(self.spark, path_glob):
            return reader.parquet().limit(0)
        return reader.load(path_glob, self.file_format, basePath=self.path)

    def partitions_of(self, df: DataFrame) -> list:
        """Return the distinct partition values in `df`."""
        return [row[0] for row in df.select(self.partition_column).distinct().collect()]

    def prepare(self, df: DataFrame) -> tuple[DataFrame, list]:
        """Run recovery, then return `df` checkpointed along with the partitions it affects."""
        self.recover()
        df, metrics = checkpointed_with(
            df, touched=f"collect_set({self.partition_column})"
        )
        return df, metrics["touched"]

    def merge(self, df: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite the affected partitions by applying `combine` to their union with `df`.

        The merge is idempotent if `combine` ignores rows that have already been merged.
        """
        df, affected_partitions = self.prepare(df)
        if affected_partitions:
            self.replace_partitions(
                combine(self.read(affected_partitions).unionByName(df))
            )

    def append(self, df: DataFrame) -> None:
        """Append `df` to its partitions as new files."""
        self._write(df, "append")

    def replace_partitions(self, df: DataFrame) -> None:
        """Replace each partition present in `df`, which may be derived from this table."""
        if not self.exists():
            self.overwrite_partitions(df)
            return
        df.write.parquet(self._staging, mode="overwrite")
        set_flag(self.spark, self._unpublished, True)
        self._publish(self.spark.read.schema(df.schema).parquet(self._staging))

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite partitions without staging, for data that can be recomputed from its source."""
        self._write(df, "overwrite")

    def recover(self) -> None:
        """Complete an overwrite that was staged but not fully published."""
        if is_flag_set(self.spark, self._unpublished):
            self._publish(self.spark.read.parquet(self._staging))

    @property
    def _staging(self) -> str:
        return f"{self.path}/_staging/rows"

    @property
    def _unpublished(self) -> str:
        return f"{self.path}/_staging/unpublished"

    def _publish(self, staged_df: DataFrame) -> None:
        self.overwrite_partitions(staged_df)
        set_flag(self.spark, self._unpublished, False)

    def _write(self, df: DataFrame, mode: str) -> None:
        repartition_for_write(df, self.partition_column).write.save(
            self.path,
            format=self.file_format,
            mode=mode,
            partitionBy=self.partition_column,
            partitionOverwriteMode="dynamic",
        )
