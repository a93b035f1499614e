"""Helpers for adding and aggregating columns using SQL expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name so Spark treats it literally, including any dots."""
    return "`" + name.replace("`", "``") + "`"


def alias_expressions(columns: Mapping[str, str]) -> list[str]:
    """Convert a name-to-SQL mapping into aliased expressions for `selectExpr`."""
    return [f"{sql} AS `{name}`" for name, sql in columns.items()]


def with_columns_evaluated_once(rows: DataFrame, **columns: str) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    Catalyst inlines ordinary column expressions into the filters and lambdas that use them, so
    JSON parsing or graph traversal would be repeated for every array element. Generator output is
    not inlined, so the expressions are wrapped in a single-row generator.
    """
    fields = ", ".join(f"'{name}', {sql}" for name, sql in columns.items())
    return rows.selectExpr("*", f"inline(array(named_struct({fields})))")


def grouped(rows: DataFrame, keys: Sequence[str], **aggregates: str) -> DataFrame:
    """Group by `keys` and compute the given SQL aggregates."""
    return rows.groupBy(*keys).agg(*map(F.expr, alias_expressions(aggregates)))


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order`. Partial aggregation avoids skew from hot keys."""
    value_columns = ", ".join(f"`{name}`" for name in rows.columns if name not in keys)
    last_rows = grouped(
        rows,
        keys,
        winner=f"max_by(struct({value_columns}), struct({', '.join(order)}))",
    )
    return last_rows.selectExpr(*keys, "winner.*")
