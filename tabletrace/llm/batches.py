"""Utilities for processing Arrow batches in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabletrace.operators.columns import quoted
from tabletrace.workers import distribute_package

# Limit on the text a task processes at once. Intermediate arrays use tens of times as much memory.
MAX_SLICE_BYTES = 4 << 20
MAX_SLICE_ROWS = (1 << 15) - 1


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute: Callable[[pa.Array], dict[str, pa.Array]],
    schema: str,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to slices of `input_col`.

    Existing columns with the same names are replaced. Other columns never leave the JVM, there is
    no shuffle, and a downstream filter on the new columns does not recompute them.
    """
    distribute_package(df.sparkSession)
    output_names = StructType.fromDDL(schema).names

    @F.arrow_udf(schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_slices(batch):
                columns = compute(batch[batch_slice])
                yield pa.StructArray.from_arrays(
                    [columns[name] for name in output_names], output_names
                )

    passthrough_cols = [quoted(name) for name in df.drop(*output_names).columns]
    return df.select(*passthrough_cols, F.inline(F.array(compute_udf(input_col))))


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Yield consecutive size-limited slices of strings or lists; oversized values get their own."""
    if pa.types.is_list(values.type):
        sizes = pc.multiply(
            pc.list_value_length(values), values.type.value_type.byte_width
        )
    else:
        sizes = pc.binary_length(values)
    offsets = sizes_to_offsets(sizes.fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        stop = (
            int(
                np.searchsorted(offsets, offsets[start] + MAX_SLICE_BYTES, side="right")
            )
            - 1
        )
        stop = min(max(stop, start + 1), start + MAX_SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def unpack_numbers(values: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat, zero-copy `dtype` view of a binary array and each value's offsets into it."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    byte_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    numbers = np.frombuffer(
        memoryview(data_buffer or b"")[byte_offsets[0] : byte_offsets[-1]], dtype
    )
    return numbers, (byte_offsets - byte_offsets[0]) // numbers.itemsize


def pack_numbers(numbers: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack numbers into one byte string per offset range; the inverse of `unpack_numbers`."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * numbers.itemsize)
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(numbers))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
