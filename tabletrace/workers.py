"""Run this package's Python code on executors that do not have it installed."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import pyarrow
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from tabletrace.scratch import shared_folder
from tabletrace.sources.filesystem import write_bytes

Batches = Iterator[pyarrow.RecordBatch]

_PACKAGE = Path(__file__).parent
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def distribute_package(spark: SparkSession) -> None:
    """Make tabletrace importable on every executor, including those that start later."""
    sc = spark.sparkContext
    if sc in _contexts_with_package or not _PACKAGE.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    zip_path = f"{shared_folder(spark)}/tabletrace-{uuid.uuid4().hex}.zip"
    write_bytes(spark, zip_path, zip_buffer.getvalue())
    sc.addPyFile(zip_path)
    _contexts_with_package.add(sc)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Distribute this package to the executors, then apply `func` with `mapInArrow`."""
    distribute_package(df.sparkSession)
    return df.mapInArrow(func, schema)
