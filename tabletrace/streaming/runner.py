"""Structured Streaming helpers for file sources and `foreachBatch` jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tabletrace.sources.filesystem import exists, require_path
from tabletrace.sources.tables import SCHEMAS


def read_table_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from `input_dir`, oldest first, using the schema of `table_name`."""
    # Use a large maxFileAge so files copied in with old modification times are still processed.
    reader = spark.readStream.schema(SCHEMAS[table_name]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def create_tick_stream(spark: SparkSession) -> DataFrame:
    """Create a stream with one row per micro-batch, to trigger jobs that poll for their input."""
    return spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Run `process_batch` every `interval`, or until available input is consumed if it is unset."""
    checkpoint_path = f"{require_path(output_dir, 'output folder')}/_progress/main"
    writer = stream_df.writeStream.foreachBatch(process_batch).outputMode("update")
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.trigger(**trigger).start(checkpointLocation=checkpoint_path)


def write_batch(batch_df: DataFrame, path: str, batch_id: int) -> None:
    """Append a micro-batch idempotently by overwriting its own `batch_id` partition."""
    batch_df.write.parquet(f"{path}/batch_id={batch_id}", mode="overwrite")


def read_batches(
    spark: SparkSession, path: str, schema: str, batch_ids: Iterable[int] | None = None
) -> DataFrame:
    """Read the output of `write_batch` at `path`, optionally restricted to `batch_ids`."""
    if batch_ids is None:
        paths = [path] if exists(spark, path) else []
    else:
        paths = [f"{path}/batch_id={batch_id}" for batch_id in batch_ids]
    return spark.read.schema(schema).parquet(*paths).drop("batch_id")
