"""A log-structured table whose amortized write cost is roughly proportional to the batch size.

Each batch is written as a *layer* of Parquet files, and layers are merged on read. A layer is
compacted with newer layers only once they reach half its size. This keeps both the number of
layers and the write amplification logarithmic.

A small manifest lists the active layers. New layers and manifests are only written to paths that
the current manifest does not use, so a job can safely fail at any point.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tabletrace.sources.filesystem import read_bytes, require_path, write_bytes


class _Manifest(NamedTuple):
    """Committed table state. `layers` holds `(layer id, row count)` pairs, oldest first."""

    version: int = 0
    last_batch: int = -1
    layers: Sequence[Sequence[int]] = ()


@dataclass(frozen=True)
class LayeredTable:
    """A single-writer table. `combine` merges rows across layers and must be associative."""

    spark: SparkSession
    path: str
    schema: str
    combine: Callable[[DataFrame], DataFrame]

    def __post_init__(self) -> None:
        require_path(self.path, "table path")

    def read(self) -> DataFrame:
        """Return the merged rows, or an empty DataFrame if the table has never been written."""
        return self.combine(self.read_layers())

    def read_layers(self) -> DataFrame:
        """Return the rows of all active layers without merging them."""
        return self._rows(*(layer_id for layer_id, _ in self._manifest().layers))

    def add(self, batch_df: DataFrame, batch_id: int | None = None) -> None:
        """Add a batch to the table. Idempotent if batches are given increasing ids."""
        manifest = self._manifest()
        if batch_id is not None and batch_id <= manifest.last_batch:
            return
        layers = list(manifest.layers)
        free_ids = (
            layer_id for layer_id in count() if layer_id not in dict(manifest.layers)
        )
        layer_id, n_rows = self._write(batch_df, next(free_ids))
        merge_ids = [layer_id]
        while layers and layers[-1][1] <= 2 * n_rows:
            older_id, n_older_rows = layers.pop()
            merge_ids = [older_id, *merge_ids]
            n_rows = n_rows + n_older_rows
        if len(merge_ids) > 1:
            layer_id, n_rows = self._write(
                self.combine(self._rows(*merge_ids)), next(free_ids)
            )
        if n_rows:
            layers.append((layer_id, n_rows))
        last_batch = manifest.last_batch if batch_id is None else batch_id
        manifest = _Manifest(manifest.version + 1, last_batch, layers)
        content = json.dumps(manifest._asdict()).encode()
        write_bytes(
            self.spark, f"{self.path}/manifest-{manifest.version % 2}.json", content
        )

    def _manifest(self) -> _Manifest:
        """Return the newer of the two manifests, ignoring any that is missing or truncated."""
        manifests = [_Manifest()]
        for slot in range(2):
            with suppress(json.JSONDecodeError):
                content = read_bytes(self.spark, f"{self.path}/manifest-{slot}.json")
                manifests.append(_Manifest(**json.loads(content)))
        return max(manifests)

    def _rows(self, *layer_ids: int) -> DataFrame:
        layer_paths = (f"{self.path}/layer-{layer_id}" for layer_id in layer_ids)
        return self.spark.read.schema(self.schema).parquet(*layer_paths)

    def _write(self, df: DataFrame, layer_id: int) -> tuple[int, int]:
        df.write.parquet(f"{self.path}/layer-{layer_id}", mode="overwrite")
        return layer_id, self._rows(layer_id).count()
