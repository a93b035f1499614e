"""Schemas and loaders for the jobs' Parquet input tables."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "employees": (
        "emp_id BIGINT, name STRING, manager_id BIGINT, year_joined INT, dept_id BIGINT, "
        "gender STRING, salary INT"
    ),
    "departments": "dept_name STRING, dept_id BIGINT",
    "page_views": (
        "domain_code STRING, page_title STRING, count_views INT, total_response_size BIGINT, "
        "view_hour TIMESTAMP_NTZ, arrived_at TIMESTAMP_NTZ"
    ),
    "domain_codes": "d_code STRING, d_name STRING",
    "csv_lines": "file_path STRING, line_no BIGINT, feed STRING, line_text STRING",
    "plan_runs": (
        "plan_id STRING, app_name STRING, application STRING, application_id STRING, "
        "ts TIMESTAMP_NTZ, arrived_at TIMESTAMP_NTZ, plan_json STRING"
    ),
    "recorder_messages": (
        "application_id STRING, seq BIGINT, kind STRING, plan_id STRING, sent_at TIMESTAMP_NTZ, "
        "arrived_at TIMESTAMP_NTZ, payload_json STRING"
    ),
    "lineage_files": "file_path STRING, modified_at TIMESTAMP_NTZ, file_text STRING",
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def local_table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame from local rows, using the schema of table `name`."""
    schema = StructType.fromDDL(SCHEMAS[name])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table = pyarrow.Table.from_pylist(records, schema=to_arrow_schema(schema))
    return spark.createDataFrame(table, schema)


def load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the recorded runs from the `plan_runs` table."""
    return load_table(spark, data_dir, "plan_runs")


def split_by_date(
    df: DataFrame, time_col: str, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows with `time_col` before `cutoff` and all others, including nulls."""
    is_before_cutoff = f"{time_col} < TIMESTAMP_NTZ '{cutoff.isoformat()}'"
    return df.where(is_before_cutoff), df.where(f"({is_before_cutoff}) IS NOT TRUE")
