"""Read raw CSV feeds of any size without dropping or failing on malformed lines.

Feeds are read as text so that large files can be split across tasks, and each line is parsed with
`split_fields`. Columns remain strings unless a job requests a numeric type.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy
import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletrace.functions.csv_text import parse_number, split_fields
from tabletrace.operators.columns import with_columns_evaluated_once, quoted
from tabletrace.sources.csv_files import DIALECT
from tabletrace.tracking.capture import alias_as_scan
from tabletrace.workers import distribute_package

# The URL-decoded path of a line's source file.
FILE_PATH_SQL = "url_decode(replace(_file_uri, '+', '%2B')) AS file_path"


@dataclass(frozen=True)
class Feed:
    """A set of CSV files with headers. Column names come from the first and apply by position.

    Records are delimited by any line break, unless `record_end` is set, in which case fields may
    contain line breaks. Set `doubled_backslashes` for files written by Spark; see `split_fields`.
    """

    path: str
    names: Sequence[str] | None = None
    record_end: str | None = None
    doubled_backslashes: bool = False


def as_feed(source: Feed | str) -> Feed:
    """Convert a path to a `Feed` with default settings, or return an existing `Feed` unchanged."""
    return source if isinstance(source, Feed) else Feed(source)


def multiline_feed(path: str) -> Feed:
    """Return a feed delimited by the ASCII record separator, so fields may contain line breaks."""
    return Feed(path, record_end="\x1e\n", doubled_backslashes=True)


def write_multiline_feed(df: DataFrame, path: str) -> None:
    """Overwrite `path` with `df` in `multiline_feed` format, which Spark's CSV writer lacks."""
    options = {option: str(value) for option, value in DIALECT.items()}
    header = F.to_csv(F.struct(*map(F.lit, df.columns)), options)
    records = df.select(
        F.to_csv(F.struct("*"), options).alias("record"),
        F.expr(
            "monotonically_increasing_id() = bigint(spark_partition_id()) << 33 AS opens_file"
        ),
    )
    texts = F.when(F.col("opens_file"), F.array(header, "record")).otherwise(
        F.array("record")
    )
    lines = records.select(F.explode(texts))
    # Write a header file even if the DataFrame is empty.
    lines = lines.union(df.sparkSession.sql("SELECT 1").select(header))
    lines.write.mode("overwrite").text(path, lineSep=multiline_feed(path).record_end)


def resolve_field_names(spark: SparkSession, feed: Feed) -> list[str]:
    """Return the configured column names, or infer them from one file's header.

    Empty and duplicate names are suffixed with their position.
    """
    names = feed.names
    if names is None:
        first_splits = _text(spark, feed).where("_metadata.file_block_start = 0")
        header = first_splits.selectExpr(
            split_fields("value", feed.doubled_backslashes)
        ).first()
        if header is None:
            raise ValueError(f"No file in {feed.path} has a header.")
        names = [name or "" for name in header[0]]
    lowercase_names = [name.lower() for name in names]
    return [
        (
            name
            if name and lowercase_names.count(name.lower()) == 1
            else f"{name}_{position}"
        )
        for position, name in enumerate(names)
    ]


def read_feed_lines(spark: SparkSession, feed: Feed) -> DataFrame:
    """Return `(_file_uri, _line_text, _is_header, _fields)` for headers and non-blank lines."""
    distribute_package(spark)
    is_file_start = F.arrow_udf(_flag_file_starts, "boolean").asNondeterministic()
    file_id_sql = (
        "IF(_metadata.file_block_start = 0, xxhash64(_metadata.file_path) | 1, 0)"
    )
    lines = _text(spark, feed).select(
        F.col("_metadata.file_path").alias("_file_uri"),
        F.col("value").alias("_line_text"),
        is_file_start(F.expr(file_id_sql)).alias("_is_header"),
    )
    return with_columns_evaluated_once(
        lines.where("_is_header OR trim(_line_text) != ''"),
        _fields=split_fields("_line_text", feed.doubled_backslashes),
    )


def validate_feed(
    spark: SparkSession,
    feed: Feed,
    string_cols: Sequence[str],
    numeric_cols: Mapping[str, str],
) -> DataFrame:
    """Parse the requested columns and flag malformed lines in `_reason`.

    `numeric_cols` maps column names to numeric types. An invalid number becomes null, and its line
    is kept and flagged `bad_number`. A line with the wrong number of fields is flagged
    `field_count`. The feed's column names are lowercased for matching.
    """
    names = resolve_field_names(spark, feed)
    positions = {name.lower(): position for position, name in enumerate(names)}
    if missing := [
        name for name in (*string_cols, *numeric_cols) if name not in positions
    ]:
        raise ValueError(f"{feed.path} lacks the columns {', '.join(missing)}.")
    fields = {
        name: f"get(_fields, {positions[name]})"
        for name in (*string_cols, *numeric_cols)
    }
    exprs = fields | {
        c: parse_number(fields[c], dtype) for c, dtype in numeric_cols.items()
    }
    columns = (
        f"{sql} AS {quoted(names[positions[name]])}" for name, sql in exprs.items()
    )
    has_bad_number = " OR ".join(
        f"({c} IS NULL AND {fields[c]} IS NOT NULL)" for c in numeric_cols
    )
    reason_sql = f"""CASE
        WHEN _is_header THEN NULL
        WHEN size(_fields) != {len(names)} THEN 'field_count'
        WHEN {has_bad_number or "false"} THEN 'bad_number' END"""
    return (
        read_feed_lines(spark, feed)
        .selectExpr("*", *columns)
        .selectExpr(
            "* EXCEPT (_fields, _line_text)",
            f"{reason_sql} AS _reason",
            "IF(_reason IS NULL, NULL, _line_text) AS _bad_text",
        )
    )


def select_feed_records(validated_df: DataFrame, feed: Feed) -> DataFrame:
    """Drop headers and metadata from `validate_feed` output and track it as a scan of the feed."""
    records = validated_df.where("NOT _is_header").drop(
        "_file_uri", "_is_header", "_reason", "_bad_text"
    )
    return alias_as_scan(records, feed.path)


def write_bad_lines(df: DataFrame, path: str) -> None:
    """Overwrite `path` with `(file_path, line_text, reason)` for lines `validate_feed` flagged."""
    bad_lines = df.where("_reason IS NOT NULL").selectExpr(
        FILE_PATH_SQL, "_bad_text", "_reason"
    )
    bad_lines.toDF("file_path", "line_text", "reason").write.parquet(
        path, mode="overwrite"
    )


def _text(spark: SparkSession, feed: Feed) -> DataFrame:
    return spark.read.text(feed.path, lineSep=feed.record_end)


def _flag_file_starts(batches: Iterator[pyarrow.Array]) -> Iterator[pyarrow.Array]:
    """Flag the first row of each file id, ignoring 0, which marks a file's later splits.

    Doing this in SQL would require a window function, which would shuffle every line.
    """
    previous_id = 0
    for batch in batches:
        file_ids = numpy.append(previous_id, batch.to_numpy())
        yield pyarrow.array((file_ids[1:] != file_ids[:-1]) & (file_ids[1:] != 0))
        previous_id = file_ids[-1]
