"""List, read and write individual files on executors.

Spark's readers skip names that start with `_` or `.`, and its writers generate their own names.
Recorder files may have any name, so tasks access them through PyArrow file systems.
"""

from __future__ import annotations

import uuid
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from fnmatch import fnmatchcase
from functools import partial
from io import BufferedReader

import pyarrow
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession

from tabletrace.functions.times import from_epoch_micros
from tabletrace.operators.parallelism import repartition_fixed
from tabletrace.scratch import reliable_checkpoint, checkpointed_with
from tabletrace.sources.filesystem import qualify_path, task_filesystem
from tabletrace.workers import Batches, map_batches

LISTING_SCHEMA = "relative_path STRING, size BIGINT, modified_micros BIGINT"

# Markers, checksums and temporary files that Spark and this library write alongside their output.
METADATA_FILE_PATTERNS = (
    "_SUCCESS",
    ".*.crc",
    ".*.tmp",
    "_temporary",
    ".spark-staging-*",
    "_staging",
    "_progress",
    "_rejected",
)

# Takes an open file and its size, and yields `(path suffix, text)` pairs.
FileReader = Callable[[BufferedReader, int], Iterator[tuple[str, str | None]]]

# After listing this many entries, a task stops and returns its unvisited directories.
_ENTRIES_PER_TASK = 10_000
_BYTES_PER_BATCH = 8 << 20
_ENTRY_SCHEMA = pyarrow.schema(
    {
        "relative_path": pyarrow.string(),
        "size": pyarrow.int64(),
        "modified_micros": pyarrow.int64(),
    }
)
_TEXT_SCHEMA = pyarrow.schema(
    {
        "file_path": pyarrow.string(),
        "micros": pyarrow.int64(),
        "file_text": pyarrow.string(),
    }
)


def list_files(
    spark: SparkSession, folder: str, ignored: Sequence[str] = METADATA_FILE_PATTERNS
) -> DataFrame:
    """Recursively list files under `folder`, skipping names that match an `ignored` pattern.

    Tasks walk the directory tree, and any directories left unvisited are redistributed across
    tasks for another pass. The result has the schema `LISTING_SCHEMA`.
    """
    walk = partial(
        _walk_folders, *task_filesystem(spark, folder), ignored, _ENTRIES_PER_TASK
    )
    pending_dirs = spark.sql("SELECT '' AS relative_path")
    files = None
    while True:
        entries, metrics = checkpointed_with(
            map_batches(pending_dirs, walk, LISTING_SCHEMA),
            n_folders="count_if(size IS NULL)",
        )
        new_files = entries.where("size IS NOT NULL")
        files = new_files if files is None else files.union(new_files)
        if not metrics["n_folders"]:
            return files
        pending_dirs = repartition_fixed(entries.where("size IS NULL"), "relative_path")


def read_files(listing: DataFrame, folder: str, read: FileReader) -> DataFrame:
    """Read the listed files with `read` and return `(file_path, modified_at, file_text)` rows.

    `file_text` is null for files that were deleted after being listed.
    """
    spark = listing.sparkSession
    read_all = partial(
        _read_file_batches,
        *task_filesystem(spark, folder),
        qualify_path(spark, folder),
        read,
    )
    schema = "file_path STRING, micros BIGINT, file_text STRING"
    contents = map_batches(
        repartition_fixed(listing, "relative_path"), read_all, schema
    )
    return contents.selectExpr(
        "file_path", f"{from_epoch_micros('micros')} AS modified_at", "file_text"
    )


def write_whole_files(files: DataFrame, root: str) -> DataFrame:
    """Write each `(relative_path, file_text)` row as a UTF-8 file under `root`.

    Returns the `relative_path` of rows skipped due to a path conflict: a file exists where a
    directory is needed, or vice versa. Each file is written to a temporary path and then renamed,
    so task retries are safe.
    """
    write = partial(_write, *task_filesystem(files.sparkSession, root))
    repartitioned = repartition_fixed(
        files.select("relative_path", "file_text"), "relative_path"
    )
    return reliable_checkpoint(
        map_batches(repartitioned, write, "relative_path STRING")
    )


def _walk_folders(
    filesystem: FileSystem,
    root: str,
    ignored: Sequence[str],
    budget: int,
    batches: Batches,
) -> Batches:
    queue = deque(
        path for batch in batches for path in batch["relative_path"].to_pylist()
    )
    while queue and budget > 0:
        folder, files = queue.popleft(), []
        for entry in filesystem.get_file_info(FileSelector(root + folder)):
            budget -= 1
            if any(fnmatchcase(entry.base_name, pattern) for pattern in ignored):
                continue
            path = f"{folder}/{entry.base_name}"
            if entry.type == FileType.Directory:
                queue.append(path)
            else:
                values = path, entry.size or 0, (entry.mtime_ns or 0) // 1000
                files.append(dict(zip(_ENTRY_SCHEMA.names, values, strict=True)))
        yield pyarrow.RecordBatch.from_pylist(files, _ENTRY_SCHEMA)
    yield pyarrow.RecordBatch.from_pylist(
        [{"relative_path": path} for path in queue], _ENTRY_SCHEMA
    )


def _read_file_batches(
    filesystem: FileSystem, root: str, uri: str, read: FileReader, batches: Batches
) -> Batches:
    rows, n_bytes = [], 0
    for file in (file for batch in batches for file in batch.to_pylist()):
        path = file["relative_path"]
        micros = file["modified_micros"]
        for suffix, text in _texts(filesystem, root + path, file["size"], read):
            rows.append(
                {"file_path": uri + path + suffix, "micros": micros, "file_text": text}
            )
            n_bytes += len(path) + len(text or "")
            if n_bytes >= _BYTES_PER_BATCH:
                yield pyarrow.RecordBatch.from_pylist(rows, _TEXT_SCHEMA)
                rows, n_bytes = [], 0
    yield pyarrow.RecordBatch.from_pylist(rows, _TEXT_SCHEMA)


def _texts(
    filesystem: FileSystem, path: str, size: int, read: FileReader
) -> Iterator[tuple[str, str | None]]:
    try:
        with BufferedReader(filesystem.open_input_file(path)) as stream:
            yield from read(stream, size)
    except FileNotFoundError:
        yield "", None


def _write(filesystem: FileSystem, root: str, batches: Batches) -> Batches:
    for batch in batches:
        conflict_mask = [
            not _replace(filesystem, f"{root}/{row['relative_path']}", row["file_text"])
            for row in batch.to_pylist()
        ]
        yield batch.select(["relative_path"]).filter(conflict_mask)


def _replace(filesystem: FileSystem, path: str, text: str) -> bool:
    """Write `path` via a temporary file. Return False on a path conflict; raise other errors."""
    folder = path.rpartition("/")[0]
    try:
        filesystem.create_dir(folder)
    except OSError:
        ancestors = [path[:end] for end, char in enumerate(path) if end and char == "/"]
        if any(entry.is_file for entry in filesystem.get_file_info(ancestors)):
            return False
        raise
    if filesystem.get_file_info(path).type == FileType.Directory:
        return False
    temp_path = f"{folder}/.{uuid.uuid4().hex}.tmp"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        stream.write(text.encode("utf-8"))
    filesystem.move(temp_path, path)
    return True
