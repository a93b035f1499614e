"""Map Parquet files to shards and define the row order within each shard.

Every row has a `slot`, its consecutive index within its shard. Files registered in place derive
their slots from row order, while rewritten files store them in a column. Like Spark's file index
for a table, a layout has one entry per file.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tabletrace.operators.columns import grouped, quoted
from tabletrace.operators.joins import broadcast_if_small

_STORED_SHARD = "tabletrace_shard"
_STORED_SLOT = "tabletrace_slot"
_FILE_SCHEMA = pa.schema(
    {
        "uri": pa.string(),
        "shard": pa.int32(),
        "first_slot": pa.int64(),
        "end_slot": pa.int64(),
    }
)


class ShardFile(NamedTuple):
    """A file whose rows have slots in the range `[first_slot, end_slot)`."""

    uri: str
    shard: int
    first_slot: int
    end_slot: int


@dataclass(frozen=True)
class Layout:
    """The schema and data files of a sharded table."""

    schema: StructType
    files: Sequence[ShardFile]

    @property
    def n_rows(self) -> int:
        """The total number of rows across all shards."""
        return sum(
            dict(sorted((file.shard, file.end_slot) for file in self.files)).values()
        )


def build_table_layout(spark: SparkSession, path: str, n_shards: int) -> Layout:
    """Assign a Parquet table's files to shards round-robin in URI order, without rewriting them."""
    df = spark.read.option("recursiveFileLookup", True).parquet(path)
    files, row_counts = [], Counter()
    for index, (uri, n_rows) in enumerate(
        sorted(df.groupBy(_file_uri(df)).count().collect())
    ):
        shard = index % n_shards
        files.append(
            ShardFile(uri, shard, row_counts[shard], row_counts[shard] + n_rows)
        )
        row_counts[shard] += n_rows
    return Layout(df.drop(_STORED_SHARD, _STORED_SLOT).schema, files)


def read_shards(spark: SparkSession, layout: Layout) -> DataFrame:
    """Read all rows with their `shard` and `slot`, replacing any data columns with those names."""
    columns = [
        name for name in layout.schema.names if name.lower() not in ("shard", "slot")
    ]
    return read_sharded_rows(spark, layout).select(
        *(f"row.{quoted(c)}" for c in columns), "shard", "slot"
    )


def read_sharded_rows(spark: SparkSession, layout: Layout) -> DataFrame:
    """Read all rows as `(row, shard, slot)`, with the data columns nested in the `row` struct."""
    schema = StructType([*layout.schema, StructField(_STORED_SLOT, LongType())])
    paths = [
        re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", unquote(file.uri)) for file in layout.files
    ]
    source_df = spark.read.schema(schema).parquet(*paths)
    rows_df = source_df.select(
        F.struct(*map(quoted, layout.schema.names)).alias("row"),
        _STORED_SLOT,
        _file_uri(source_df),
        source_df.metadataColumn("_metadata")["row_index"].alias("row_index"),
    )
    estimated_bytes = sum(len(file.uri) + 40 for file in layout.files)
    return rows_df.join(
        broadcast_if_small(_create_files_df(spark, layout), estimated_bytes), "uri"
    ).selectExpr(
        "row", "shard", f"coalesce({_STORED_SLOT}, first_slot + row_index) AS slot"
    )


def write_sharded_rows(df: DataFrame, path: str) -> list[ShardFile]:
    """Write `(row, shard, slot)` rows to a new directory without a shuffle and return its files."""
    rows_df = df.selectExpr(
        "row.*", f"shard AS {_STORED_SHARD}", f"slot AS {_STORED_SLOT}"
    )
    rows_df = rows_df.sortWithinPartitions(_STORED_SHARD, _STORED_SLOT)
    rows_df.write.partitionBy(_STORED_SHARD).parquet(path)
    written_df = df.sparkSession.read.schema(rows_df.schema).parquet(path)
    files_df = grouped(
        written_df.select(_file_uri(written_df), _STORED_SHARD, _STORED_SLOT),
        ["uri", _STORED_SHARD],
        first_slot=f"min({_STORED_SLOT})",
        end_slot=f"max({_STORED_SLOT}) + 1",
    )
    return sorted(ShardFile(*file) for file in files_df.collect())


def save_layout(spark: SparkSession, layout: Layout, layout_dir: str) -> None:
    """Write the layout's manifest, storing the data schema as the type of a null struct column."""
    manifest_df = _create_files_df(spark, layout).withColumn(
        "row", F.lit(None).cast(layout.schema)
    )
    manifest_df.coalesce(1).write.parquet(f"{layout_dir}/manifest")


def load_layout(spark: SparkSession, layout_dir: str) -> Layout:
    """Load a layout written by `save_layout`."""
    manifest_df = spark.read.parquet(f"{layout_dir}/manifest")
    files = [ShardFile(*file) for file in manifest_df.drop("row").collect()]
    return Layout(manifest_df.schema["row"].dataType, files)


def _file_uri(df: DataFrame) -> Column:
    return df.metadataColumn("_metadata")["file_path"].alias("uri")


def _create_files_df(spark: SparkSession, layout: Layout) -> DataFrame:
    files = [file._asdict() for file in layout.files]
    return spark.createDataFrame(pa.Table.from_pylist(files, _FILE_SCHEMA))
