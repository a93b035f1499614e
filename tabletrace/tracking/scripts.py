"""Run user-supplied SQL with lineage tracking."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tabletrace.sources.filesystem import require_path
from tabletrace.tracking.settings import create_tracker_from_config


class SqlWrite(NamedTuple):
    """A query whose result overwrites the Parquet dataset at `path`, tracked as run `name`."""

    name: str
    query: str
    path: str


def run_sql_script(
    spark: SparkSession,
    inputs: Mapping[str, DataFrame],
    writes: Iterable[SqlWrite],
    config_overrides: Mapping[str, str] | None = None,
) -> None:
    """Register `inputs` as temp views and run `writes` in order, recording lineage after each.

    `config_overrides` configures the recorders; see `create_tracker_from_config`.
    """
    tracker = create_tracker_from_config(spark, config_overrides)
    for name, df in inputs.items():
        df.createOrReplaceTempView(name)
    for name, query, path in writes:
        tracker.tracked(_replace, name)(
            spark.sql(query), require_path(path, f"path of {name}")
        )


def _replace(rows: DataFrame, path: str) -> None:
    rows.write.parquet(path, mode="overwrite")
