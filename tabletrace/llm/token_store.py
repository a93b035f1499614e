"""Store a tokenised corpus as a folder of plane files, sorted by `doc_id`.

Each task writes the files for one `doc_id` range, using file names unique to the task attempt.
Spark then commits a manifest, and only the files listed in it belong to the store. A failed or
repeated task can therefore leave an orphan file, but never causes missing or duplicate records.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import partial
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletrace.llm.batches import (
    MAX_SLICE_BYTES,
    MAX_SLICE_ROWS,
    iter_slices,
    sanitize_text,
)
from tabletrace.llm.plane_format import (
    BIT_PLANES,
    BYTE_PLANES,
    PlaneReader,
    PlaneWriter,
)
from tabletrace.llm.token_ids import TextEncoder
from tabletrace.operators.parallelism import repartition_fixed
from tabletrace.sources.filesystem import task_filesystem
from tabletrace.workers import Batches, map_batches

_MANIFEST_SCHEMA = (
    "task BIGINT, part BIGINT, name STRING, n_documents BIGINT, n_ids BIGINT"
)
_DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int64(), "ids": pa.binary()}
)


@dataclass(frozen=True)
class FileSettings:
    """Layout and size limits for plane files.

    A file rolls over after the document that brings it to `file_ids` or `file_documents`.
    """

    plane_bits: int = BYTE_PLANES
    chunk_ids: int = 1 << 16
    file_ids: int = 1 << 28
    file_documents: int = 1 << 19

    def __post_init__(self) -> None:
        if self.plane_bits not in (BIT_PLANES, BYTE_PLANES) or self.chunk_ids < 1:
            raise ValueError(
                "A plane holds 1 or 8 bits of each id, and a chunk at least one id."
            )

    def is_full(self, writer: PlaneWriter) -> bool:
        """Return whether the next document should start a new file."""
        return (
            writer.n_ids >= self.file_ids or writer.n_documents >= self.file_documents
        )


def write_token_store(
    documents: DataFrame,
    encoder: TextEncoder,
    folder: str,
    settings: FileSettings = FileSettings(),
) -> None:
    """Tokenise each full `text` once and write the ids to a new `folder`, by ascending `doc_id`.

    Null or empty text is stored as just the end id, and long texts span multiple chunks. Rows with
    duplicate ids are all kept, ordered by a hash of their text, and null ids sort last. Empty
    input produces a store with no plane files. Other columns are ignored.
    """
    filesystem, root = task_filesystem(documents.sparkSession, f"{folder}/ids")
    sort_keys = F.col("doc_id").asc_nulls_last(), F.col("tie")
    sorted_documents = (
        documents.select(
            F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
        )
        .withColumn("tie", F.xxhash64("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    write_partition = partial(_write_files, encoder, filesystem, root, settings)
    map_batches(sorted_documents, write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def list_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file in the store, with its global token offset as `start`."""
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    return manifest.selectExpr(
        "*", "sum(n_ids) OVER (ORDER BY task, part) - n_ids AS start"
    )


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return `(doc_id, start, ids)` for each document, where `start` is its global token offset."""
    read_partition = partial(_read_files, *task_filesystem(spark, f"{folder}/ids"))
    files = repartition_fixed(list_token_files(spark, folder))
    return map_batches(files, read_partition, "doc_id BIGINT, start BIGINT, ids BINARY")


def _write_files(
    encoder: TextEncoder,
    filesystem: FileSystem,
    root: str,
    settings: FileSettings,
    batches: Batches,
) -> Batches:
    partition_id = TaskContext.get().partitionId()
    documents = chain.from_iterable(
        zip(
            batch["doc_id"][row_slice].to_pylist(),
            encoder(batch["text"][row_slice]).to_pylist(),
            strict=True,
        )
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    )
    for file_index, first_document in enumerate(documents):
        name = f"part-{partition_id:06}-{file_index:04}-{uuid.uuid4().hex}.planes"
        filesystem.create_dir(root)
        with filesystem.open_output_stream(
            f"{root}/{name}", compression=None
        ) as stream:
            writer = PlaneWriter(stream, settings.plane_bits, settings.chunk_ids)
            for doc_id, ids in chain([first_document], documents):
                writer.add(doc_id, ids)
                if settings.is_full(writer):
                    break
            writer.finish()
        counts = {"n_documents": writer.n_documents, "n_ids": writer.n_ids}
        yield pa.RecordBatch.from_pylist(
            [{"task": partition_id, "part": file_index, "name": name, **counts}]
        )


def _read_files(filesystem: FileSystem, root: str, batches: Batches) -> Batches:
    rows, n_bytes = [], 0
    for file in chain.from_iterable(batch.to_pylist() for batch in batches):
        with filesystem.open_input_file(f"{root}/{file['name']}") as stream:
            for doc_id, start, ids in PlaneReader(stream).documents():
                rows.append(
                    {
                        "doc_id": doc_id,
                        "start": file["start"] + start,
                        "ids": ids.tobytes(),
                    }
                )
                n_bytes += ids.nbytes
                if n_bytes >= MAX_SLICE_BYTES or len(rows) >= MAX_SLICE_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, _DOCUMENT_SCHEMA)
                    rows, n_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _DOCUMENT_SCHEMA)
