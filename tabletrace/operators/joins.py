"""Choose a join strategy based on the measured size of one side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tabletrace.jvm import get_broadcast_threshold
from tabletrace.scratch import checkpointed_with

_VARIABLE_WIDTH_TYPES = (ArrayType, BinaryType, MapType, StringType, StructType)
_BYTES_PER_FIELD = 16


def prepare_join_side(df: DataFrame) -> DataFrame:
    """Prepare a per-key aggregate for joining back to potentially skewed data.

    The aggregate is checkpointed and measured. If small enough, it is broadcast to avoid shuffling
    the other side. Otherwise both sides enter the join directly from a shuffle, the only plan
    shape in which adaptive query execution (AQE) splits skewed partitions across tasks.
    """
    df, metrics = checkpointed_with(df, n_bytes=size_in_bytes_sql(df))
    return broadcast_if_small(df, metrics["n_bytes"])


def size_in_bytes_sql(df: DataFrame, condition: str = "true") -> str:
    """Build a SQL aggregate that estimates the size in bytes of rows matching `condition`."""
    size_exprs = [f"{_BYTES_PER_FIELD * len(df.schema)}L"] + [
        f"coalesce(octet_length(CAST(`{field.name}` AS STRING)), 0)"
        for field in df.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    ]
    return f"coalesce(sum(IF({condition}, {' + '.join(size_exprs)}, 0)), 0)"


def fits_broadcast_threshold(df: DataFrame, n_bytes: int) -> bool:
    """Return whether `n_bytes` is within the broadcast threshold of the DataFrame's session."""
    return n_bytes <= get_broadcast_threshold(df.sparkSession)


def broadcast_if_small(df: DataFrame, n_bytes: int) -> DataFrame:
    """Add a broadcast hint to `df` if `n_bytes` is within the broadcast threshold."""
    return F.broadcast(df) if fits_broadcast_threshold(df, n_bytes) else df
