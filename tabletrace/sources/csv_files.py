"""Read and write folders of CSV files, preserving string values exactly."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField

from tabletrace.operators.columns import quoted

# Line separator used by `write_csv`.
RECORD_DELIMITER = "\n"

# Spark's CSV writer trims whitespace by default.
DIALECT = {
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_lookup(
    spark: SparkSession, path: str, record_end: str | None = None
) -> DataFrame:
    """Read small CSV files with a header as string columns. Quoted fields may contain line breaks.

    Embedded line breaks are preserved exactly if `record_end` is set to the record delimiter.
    Files are not split across tasks, so use a `Feed` for large inputs.
    """
    return _build_csv_reader(spark, record_end).csv(path, header=True, multiLine=True)


def read_csv_columns(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    header: bool = False,
    record_end: str | None = None,
) -> DataFrame:
    """Read fields by position into `columns`. Missing fields are null; extra fields are dropped."""
    schema = ", ".join(
        f"{quoted(name)} {sql_type}" for name, sql_type in columns.items()
    )
    return _build_csv_reader(spark, record_end).csv(path, schema=schema, header=header)


def write_csv(
    rows: DataFrame, path: str, header: bool = False, single_file: bool = False
) -> None:
    """Overwrite the `path` folder with CSV files. Decimals are written without trailing zeros.

    `single_file` is intended for small reports. It uses `repartition` rather than `coalesce`,
    adding a shuffle so that upstream stages keep their parallelism.
    """
    formatted = rows.select(*map(_strip_trailing_zeros, rows.schema))
    output = formatted.repartition(1) if single_file else formatted
    output.write.csv(
        path, mode="overwrite", header=header, lineSep=RECORD_DELIMITER, **DIALECT
    )


def _build_csv_reader(spark: SparkSession, record_end: str | None) -> DataFrameReader:
    reader = spark.read.options(**DIALECT)
    return reader.options(multiLine=True, lineSep=record_end) if record_end else reader


def _strip_trailing_zeros(field: StructField) -> Column:
    column = F.col(quoted(field.name))
    if not (isinstance(field.dataType, DecimalType) and field.dataType.scale):
        return column
    formatted = F.format_number(column, field.dataType.scale)
    return F.regexp_replace(formatted, r",|\.?0*$", "").alias(field.name)
