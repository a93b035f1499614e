"""Raw CSV ingestion: copying, schema-validated loading and type profiling.

Loading and profiling read a table of lines, `(file_path, line_no, feed, line_text)`, so that each
issue can be traced to its source line. Line 1 of each file is its header.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, StringType, StructType

from tabletrace.functions.csv_text import (
    parse_number,
    split_fields,
    type_name,
    type_rank,
)
from tabletrace.operators.columns import with_columns_evaluated_once, grouped, quoted
from tabletrace.operators.joins import prepare_join_side
from tabletrace.scratch import cached, reliable_checkpoint
from tabletrace.sources.csv_files import write_csv
from tabletrace.sources.feeds import Feed, as_feed, read_feed_lines, resolve_field_names
from tabletrace.sources.filesystem import require_path
from tabletrace.tracking.capture import alias_as_scan

_IS_DATA_LINE = "line_no > 1 AND trim(line_text) != ''"


def run_copy_job(
    spark: SparkSession,
    source: Feed | str,
    output_path: str,
    write: Callable[..., None] = write_csv,
) -> None:
    """Copy CSV files, dropping headers and blank lines and normalizing integer formatting.

    Types are inferred over all files. Pass a tracked `write` to record the job's lineage.
    """
    feed = as_feed(source)
    output_path = require_path(output_path, "output path")
    # A double has only about 15 digits of precision, so keep those columns as strings.
    columns = [
        f"CAST(get(_fields, {position}) AS {data_type.replace('double', 'string')}) AS {quoted(name)}"
        for position, (name, data_type) in enumerate(infer_types(spark, feed).items())
    ]
    records = read_feed_lines(spark, feed).where("NOT _is_header").selectExpr(*columns)
    # The resolver starts from a projection, so without one a tracked copy would report no lineage.
    write(alias_as_scan(records, feed.path).select("*"), output_path)


def infer_types(spark: SparkSession, feed: Feed) -> dict[str, str]:
    """Infer each column's narrowest type (int, bigint, double or string) across all files.

    Spark's schema inference is not used because it treats `12,500`, `1d` and `NaN` as numbers and
    reformats date-like values.
    """
    names = resolve_field_names(spark, feed)
    ranks = (type_rank(f"get(_fields, {position})") for position in range(len(names)))
    data_lines = read_feed_lines(spark, feed).where("NOT _is_header")
    inferred_types = data_lines.selectExpr(
        *(type_name(f"max({rank})") for rank in ranks)
    ).first()
    return dict(zip(names, inferred_types, strict=True))


def validate_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return each data line with its `status` and the typed `schema` columns (null unless `ok`).

    The status is `field_count` for too few or too many fields, and `bad_number` if a value in an
    integer column is not an optional sign followed by digits, or is out of range for its type.
    """
    column_exprs = []
    bad_number_conditions = ["false"]
    for position, column in enumerate(schema):
        value = field = f"fields[{position}]"
        if isinstance(column.dataType, IntegralType):
            value = parse_number(field, column.dataType.simpleString())
            bad_number_conditions.append(f"({field} IS NOT NULL AND {value} IS NULL)")
        elif not isinstance(column.dataType, StringType):
            raise ValueError(f"Column {column.name} is neither an integer nor text.")
        column_exprs.append(f"IF(status = 'ok', {value}, NULL) AS `{column.name}`")
    status = f"""CASE
        WHEN size(fields) != {len(schema)} THEN 'field_count'
        WHEN {" OR ".join(bad_number_conditions)} THEN 'bad_number'
        ELSE 'ok' END"""
    parsed_lines = with_columns_evaluated_once(
        lines.where(_IS_DATA_LINE), fields=split_fields("line_text")
    )
    return with_columns_evaluated_once(parsed_lines, status=status).selectExpr(
        "file_path", "line_no", "line_text", "status", *column_exprs
    )


def load_lines(
    lines: DataFrame, schema: StructType, table_path: str, quarantine_path: str
) -> None:
    """Write valid records to a typed table and quarantine the rest with their text and `reason`."""
    table_path = require_path(table_path, "table path")
    quarantine_path = require_path(quarantine_path, "quarantine path")
    with cached(validate_lines(lines, schema)) as validated_lines:
        valid_records = validated_lines.where("status = 'ok'").drop(
            "line_text", "status"
        )
        valid_records.write.parquet(table_path, mode="overwrite")
        invalid_lines = validated_lines.where("status != 'ok'").selectExpr(
            "file_path", "line_no", "line_text", "status AS reason"
        )
        invalid_lines.write.parquet(quarantine_path, mode="overwrite")


def profile_column_types(lines: DataFrame) -> DataFrame:
    """Return the file-level and feed-level inferred types for each header field of each file.

    When a column's type was widened, the files whose type equals the feed type are the cause.
    """
    fields = lines.where(f"line_no = 1 OR ({_IS_DATA_LINE})").selectExpr(
        "file_path",
        "feed",
        "line_no = 1 AS is_header",
        f"posexplode({split_fields('line_text')}) AS (pos, field)",
    )
    ranked_fields = fields.selectExpr(
        "*",
        "IF(is_header, field, NULL) AS column_name",
        f"IF(is_header, NULL, {type_rank('field')}) AS rank",
    )
    group_keys = ["file_path", "pos", "feed", "is_header", "column_name"]
    profile = reliable_checkpoint(
        grouped(ranked_fields, group_keys, n_values="count(rank)", rank="max(rank)")
    )
    file_types = grouped(
        profile,
        ["file_path", "pos"],
        feed="max(feed) FILTER (WHERE is_header)",
        column_name="max(column_name)",
        n_values="sum(n_values)",
        file_type=type_name("max(rank)"),
    )
    feed_types = grouped(profile, ["feed", "pos"], feed_type=type_name("max(rank)"))
    return file_types.join(prepare_join_side(feed_types), ["feed", "pos"]).select(
        *file_types.columns, "feed_type"
    )
