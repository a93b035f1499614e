"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from contextlib import closing
from urllib.parse import quote

import pyarrow
from pyarrow import fs
from pyspark.sql import SparkSession

from tabletrace.jvm import resolve_hadoop_path, get_hadoop_setting

# Maps PyArrow S3 options to the equivalent Hadoop settings.
_S3_SETTINGS = {
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
    "endpoint_override": "endpoint",
    "region": "endpoint.region",
}


def require_path(path: str | None, description: str) -> str:
    """Return `path` as a string, failing fast if it is missing or blank."""
    if path is None or not str(path).strip():
        raise ValueError(f"The {description} is required.")
    return str(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a glob pattern matches any file or directory."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, pattern)
    return bool(filesystem.globStatus(hadoop_path))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file from the driver."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(filesystem.create(hadoop_path)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file, returning empty bytes if it does not exist."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return b""
    with closing(filesystem.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def set_flag(spark: SparkSession, path: str, value: bool) -> None:
    """Persist a boolean as a marker file: one byte for true, empty for false."""
    write_bytes(spark, path, b"1" if value else b"")


def is_flag_set(spark: SparkSession, path: str) -> bool:
    """Return the value last written by `set_flag`, or False if there is none."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        filesystem.exists(hadoop_path)
        and filesystem.getFileStatus(hadoop_path).getLen() > 0
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as Spark resolves it, including scheme and authority."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def task_filesystem(spark: SparkSession, path: str) -> tuple[fs.FileSystem, str]:
    """Return a PyArrow file system for use in Python tasks, and the location of `path` within it.

    The S3 endpoint and credentials come from the Hadoop configuration. Storage that PyArrow cannot
    open raises on the driver, before any task runs.
    """
    uri = qualify_path(spark, path)
    scheme, _, location = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + location.lstrip("/")
    if scheme in ("s3", "s3a"):
        location = location.lstrip("/")
        bucket = location.partition("/")[0]
        options = {
            option: get_hadoop_setting(spark, f"fs.s3a.bucket.{bucket}.{key}")
            or get_hadoop_setting(spark, f"fs.s3a.{key}")
            for option, key in _S3_SETTINGS.items()
        }
        return (
            fs.S3FileSystem(**{key: value for key, value in options.items() if value}),
            location,
        )
    try:
        return fs.FileSystem.from_uri(quote(uri, safe="/:@"))
    except (pyarrow.ArrowException, OSError) as error:
        raise ValueError(
            f"Tasks cannot write single files to {uri}: {error}"
        ) from error
