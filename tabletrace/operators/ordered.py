"""Running aggregates over ordered groups of any size.

A window function processes each group in a single task, which fails on heavily skewed data. This
module first range-partitions the rows into slices and runs the window within each slice. When a
group spans several slices, each slice passes one row of partial aggregates to the later ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletrace.operators.columns import with_columns_evaluated_once, grouped
from tabletrace.operators.joins import prepare_join_side
from tabletrace.operators.parallelism import shuffle_partitions
from tabletrace.scratch import reliable_checkpoint, checkpointed_with

_MAX_SLICES = 10_000
_SAMPLE_PER_SLICE = 20
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `value` with mergeable partial results. Other fields are SQL templates."""

    value: str
    over_window: str
    over_slice: str
    combined: str


def running_last(value: str) -> RunningAggregate:
    """Define a running aggregate that returns the last non-null value."""
    over_slice = "max_by({value}, struct({order})) FILTER (WHERE {value} IS NOT NULL)"
    return RunningAggregate(
        value, "last({value}, true)", over_slice, "coalesce({near}, {far})"
    )


def running_sum(value: str) -> RunningAggregate:
    """Define a running sum that returns 0 when there are no values."""
    return RunningAggregate(
        value,
        "sum({value})",
        "sum({value})",
        "coalesce({near}, 0) + coalesce({far}, 0)",
    )


def running_max(value: str) -> RunningAggregate:
    """Define a running maximum."""
    return RunningAggregate(
        value, "max({value})", "max({value})", "greatest({near}, {far})"
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows range-partitioned into slices by `build_ordered_groups`.

    `sliced` holds all rows, and `divided` holds those whose group touches a slice boundary.
    """

    sliced: DataFrame
    divided: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @property
    def rows(self) -> DataFrame:
        """All rows, including any aggregate columns added so far."""
        return self.sliced.drop("_slice")

    def with_earlier(self, **aggregates: RunningAggregate) -> OrderedGroups:
        """Add running aggregates over all preceding rows in each row's group.

        Chained calls share one shuffle and sort, and each window runs once. A later aggregate may
        reference columns added here, but its per-slice partial result sees their end-of-slice value.
        """
        keys = ", ".join(self.keys)
        order = ", ".join(self.order)
        row_window = f"OVER (PARTITION BY _slice, {keys} ORDER BY {order} {_PRECEDING_ROWS_FRAME})"
        slice_window = (
            f"OVER (PARTITION BY {keys} ORDER BY _slice {_PRECEDING_ROWS_FRAME})"
        )
        partial_aggs = {}
        prefix_exprs = []
        row_exprs = []
        slice_end_exprs = []
        for name, agg in aggregates.items():
            partial_column = f"_part_{name}"
            prefix_column = f"_far_{name}"
            local_sql = f"{agg.over_window.format(value=agg.value)} {row_window}"
            partial_aggs[partial_column] = agg.over_slice.format(
                value=agg.value, order=order
            )
            prefix_exprs.append(
                f"{agg.over_window.format(value=partial_column)} {slice_window} AS {prefix_column}"
            )
            row_exprs.append(
                f"{agg.combined.format(near=local_sql, far=prefix_column)} AS {name}"
            )
            slice_end_exprs.append(
                f"{agg.combined.format(near=partial_column, far=prefix_column)} AS {name}"
            )

        # Only a slice's first and last group can touch a boundary, so at most two rows per slice
        # are broadcast.
        join_keys = ["_slice", *self.keys]
        summaries = F.broadcast(
            grouped(self.divided, join_keys, **partial_aggs).selectExpr(
                "*", *prefix_exprs
            )
        )
        existing_columns = [f"`{name}`" for name in self.sliced.columns]
        return replace(
            self,
            sliced=self.sliced.join(summaries, join_keys, "left").selectExpr(
                *existing_columns, *row_exprs
            ),
            divided=self.divided.join(summaries, join_keys, "left").selectExpr(
                *existing_columns, *slice_end_exprs
            ),
        )


def build_ordered_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> OrderedGroups:
    """Range-partition `df` into slices for running aggregates.

    Keys must be non-null, and `order` must be unique within a key. Slice boundaries are literals in
    the query plan, so every stage and retry sees the same slices.
    """
    df, metrics = checkpointed_with(df, n_rows="count(1)")
    group_key = f"struct({', '.join(keys)})"
    sort_key = f"struct({group_key} AS _group, {', '.join(order)})"
    n_slices = min(shuffle_partitions(df), _MAX_SLICES)
    steps = ", ".join(
        str(1 << power) for power in reversed(range(n_slices.bit_length()))
    )
    binary_search_sql = f"""aggregate(
        array({steps}), 0, (n, step) -> IF(get(_cuts, n + step - 1) <= {sort_key}, n + step, n))"""
    with_boundaries = df.withColumn(
        "_cuts", _sample_slice_boundaries(df, metrics["n_rows"], sort_key, n_slices)
    )
    sliced = with_columns_evaluated_once(with_boundaries, _slice=binary_search_sql)
    is_boundary_group = f"get(_cuts, _slice - 1)._group = {group_key} OR get(_cuts, _slice)._group = {group_key}"
    return OrderedGroups(
        sliced.drop("_cuts"), sliced.where(is_boundary_group).drop("_cuts"), keys, order
    )


def _sample_slice_boundaries(
    df: DataFrame, n_rows: int, sort_key: str, n_slices: int
) -> Column:
    """Return a sorted array of slice lower bounds. Sampling affects only slice balance."""
    fraction = min(_SAMPLE_PER_SLICE * n_slices / max(n_rows, 1), 1.0)
    quantiles_sql = f"""array_compact(transform(
        sequence(1L, {n_slices}), n -> get(places, int(n * size(places) DIV {n_slices}))))"""
    sample = df.sample(fraction, seed=0).selectExpr(
        f"sort_array(collect_list({sort_key})) AS places"
    )
    boundaries_json = sample.selectExpr(f"to_json({quantiles_sql})").first()[0]
    return F.sort_array(F.from_json(F.lit(boundaries_json), sample.schema[0].dataType))


def with_row_number(
    df: DataFrame, order: Sequence[str], name: str, first: int = 1
) -> DataFrame:
    """Add a consecutive global row number sorted by `order`. Ties are broken arbitrarily."""
    # The tie-breaker lets a slice boundary fall within a large group of equal rows.
    single_group = df.selectExpr(
        "*", "0 AS _all", "monotonically_increasing_id() AS _tie"
    )
    numbered = build_ordered_groups(
        single_group, ["_all"], [*order, "_tie"]
    ).with_earlier(_before=running_sum("1"))
    return numbered.rows.selectExpr(
        f"_before + {first:d} AS {name}", *(f"`{column}`" for column in df.columns)
    )


def exact_medians(df: DataFrame, key: str, value: str) -> DataFrame:
    """Return `(key, n_values, median)`, ignoring nulls. Even counts average the middle two."""
    counts = grouped(df.where(f"{value} IS NOT NULL"), [key, value], copies="count(1)")
    groups = build_ordered_groups(counts, [key], [value])
    group_sizes = prepare_join_side(grouped(groups.rows, [key], n_values="sum(copies)"))
    middle_values = (
        groups.with_earlier(smaller=running_sum("copies"))
        .rows.join(group_sizes, key)
        .where("2 * smaller <= n_values AND n_values <= 2 * (smaller + copies)")
    )
    # Checkpoint first: aggregating directly after the join would disable AQE skew join handling.
    return grouped(
        reliable_checkpoint(middle_values), [key, "n_values"], median=f"avg({value})"
    )
