"""Change the number or sizes of shards with minimal data movement.

Spark computes the sizes of blocks of consecutive rows. A minimum-cost flow from old shard sizes to
new shard capacities determines how many bytes to transfer between shards, and those bytes are
taken as blocks from the end of each shard. The few blocks that span a flow boundary are split and
measured again, down to single rows. Only files containing a moved row are rewritten. The new
layout reuses all other files, and unmoved rows keep their slots.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletrace.llm.batches import sizes_to_offsets
from tabletrace.llm.min_cost_flow import solve_min_cost_flow
from tabletrace.llm.shard_layout import (
    Layout,
    read_sharded_rows,
    read_shards,
    save_layout,
    write_sharded_rows,
)
from tabletrace.operators.columns import grouped

# Maps (old shard, new shard) to the transfer cost per byte.
CostFunction = Callable[[int, int], int]


class Block(NamedTuple):
    """A contiguous range of rows in a shard."""

    shard: int
    first_slot: int
    n_rows: int
    n_bytes: int


class Transfer(NamedTuple):
    """A move of one block to the end of another shard."""

    shard: int
    first_slot: int
    n_bytes: int
    new_shard: int
    new_first_slot: int
    n_rows: int


@dataclass(frozen=True)
class Resharding:
    """The new layout and the transfers that produced it."""

    layout: Layout
    transfers: Sequence[Transfer]


def bytes_moved(old_shard: int, new_shard: int) -> int:
    """Return the default cost per byte: 1 if the shard changes, otherwise 0."""
    return int(old_shard != new_shard)


def reshard(
    spark: SparkSession,
    layout: Layout,
    weights: Sequence[int],
    size: Column,
    output_dir: str,
    cost_fn: CostFunction = bytes_moved,
    max_blocks: int = 1 << 15,
) -> Resharding:
    """Resize each shard `i` in proportion to `weights[i]`, using `size` as the bytes per row.

    Rewritten files are saved to the new `output_dir`, followed by the manifest. Existing files are
    never modified or deleted, so a failed run leaves the old layout intact. Each sizing pass
    collects about `max_blocks` blocks; shards are split at the nearest row regardless of its value.

    Rows are moved unchanged: nulls, empty or long texts, ties and duplicates each get their own
    slot, and a null size counts as 0. If there are fewer rows than shards, some shards stay empty.
    Empty input produces a layout with no files. Data columns named `shard` or `slot` are preserved
    in the files.
    """
    n_rows = layout.n_rows
    width = -(-n_rows // max_blocks) or 1
    sizes_df = read_shards(spark, layout).select("shard", "slot", size.alias("size"))
    blocks = _measure_blocks(sizes_df, f"slot - slot % {width}")
    split_fn = partial(_split_blocks, spark, layout, size, width, max_blocks)
    transfers = plan_transfers(blocks, weights, cost_fn, split_fn)

    first_moved_slots = {
        transfer.shard: transfer.first_slot for transfer in reversed(transfers)
    }
    files = [
        file
        for file in layout.files
        if file.end_slot <= first_moved_slots.get(file.shard, n_rows)
    ]
    if transfers:
        affected_layout = replace(layout, files=sorted(set(layout.files) - set(files)))
        reassigned_df = _join_blocks(
            read_sharded_rows(spark, affected_layout), transfers, width, "left"
        ).selectExpr(
            "row",
            "CAST(coalesce(new_shard, shard) AS INT) AS shard",
            "slot + coalesce(new_first_slot - first_slot, 0) AS slot",
        )
        files += write_sharded_rows(reassigned_df, f"{output_dir}/data")
    new_layout = replace(layout, files=files)
    save_layout(spark, new_layout, output_dir)
    return Resharding(new_layout, transfers)


def plan_transfers(
    blocks: Sequence[Block],
    weights: Sequence[int],
    cost_fn: CostFunction = bytes_moved,
    split_fn: Callable[[list[Block]], list[Block]] | None = None,
) -> list[Transfer]:
    """Compute the minimum-cost transfers. `blocks` must be sorted by shard and slot.

    `split_fn` subdivides blocks that span a flow boundary, down to single rows. Without it,
    transfers are rounded to whole blocks. A transfer never spans more than one input block.
    """
    if sum(weights) <= 0 or min(weights) < 0:
        raise ValueError("Shares must not be negative, and some shard must have one.")
    if not blocks:
        return []
    by_shard = _group_by_shard(blocks)
    supplies = [
        sum(block.n_bytes for block in shard_blocks)
        for shard_blocks in by_shard.values()
    ]
    capacities = [-(-sum(supplies) * weight // sum(weights)) for weight in weights]
    costs = np.array(
        [[cost_fn(src, dest) for dest in range(len(weights))] for src in by_shard]
    )
    flows = solve_min_cost_flow(supplies, capacities, costs)

    block_starts = {(block.shard, block.first_slot) for block in blocks}
    fallback_shard = int(np.argmax(weights))
    destinations, boundary_blocks = _assign_destinations(
        by_shard, flows, fallback_shard
    )
    while split_fn and boundary_blocks:
        blocks = sorted(
            [*(set(blocks) - boundary_blocks), *split_fn(sorted(boundary_blocks))]
        )
        destinations, boundary_blocks = _assign_destinations(
            _group_by_shard(blocks), flows, fallback_shard
        )

    row_counts = Counter()
    for block, shard in zip(blocks, destinations, strict=True):
        row_counts[shard] += block.n_rows * (shard == block.shard)
    transfers = []
    for block, shard in _merge_adjacent_blocks(blocks, destinations, block_starts):
        if shard != block.shard:
            src, first_slot, n_rows, n_bytes = block
            transfers.append(
                Transfer(src, first_slot, n_bytes, shard, row_counts[shard], n_rows)
            )
            row_counts[shard] += n_rows
    return transfers


def _group_by_shard(blocks: Sequence[Block]) -> dict[int, list[Block]]:
    return {
        shard: list(group)
        for shard, group in groupby(blocks, lambda block: block.shard)
    }


def _assign_destinations(
    by_shard: Mapping[int, list[Block]], flows: np.ndarray, fallback_shard: int
) -> tuple[list[int], set[Block]]:
    """Assign each block a destination by splitting its shard at the flow boundaries.

    The flow that stays in the shard is assigned first, and each destination's rounding error
    carries over to its next flow. Also returns the multi-row blocks that span a flow boundary,
    with or without that rounding adjustment.
    """
    destinations: list[int] = []
    boundary_blocks: set[Block] = set()
    shortfalls = np.zeros(flows.shape[1], np.int64)
    for (shard, blocks), shard_flows in zip(by_shard.items(), flows, strict=True):
        offsets = sizes_to_offsets([block.n_bytes for block in blocks])
        start = 0
        dest_shards = sorted(
            np.flatnonzero(shard_flows).tolist(),
            key=lambda new_shard: new_shard != shard,
        ) or [fallback_shard]
        for dest, exact_end in zip(
            dest_shards, shard_flows[dest_shards].cumsum(), strict=True
        ):
            required_bytes = shard_flows[dest] + shortfalls[dest]
            # Use absolute offsets so rounding errors do not accumulate on the last destination.
            target_end = exact_end + shortfalls[dest]
            stop = len(blocks)
            if dest != dest_shards[-1]:
                stop = start + int(np.abs(offsets[start:] - target_end).argmin())
                for end in (exact_end, target_end):
                    indices = np.flatnonzero((offsets[:-1] < end) & (end < offsets[1:]))
                    boundary_blocks.update(
                        blocks[i] for i in indices if blocks[i].n_rows > 1
                    )
            destinations += [dest] * (stop - start)
            shortfalls[dest], start = (
                required_bytes - (offsets[stop] - offsets[start]),
                stop,
            )
    return destinations, boundary_blocks


def _merge_adjacent_blocks(
    blocks: Sequence[Block],
    destinations: Sequence[int],
    block_starts: set[tuple[int, int]],
) -> list[tuple[Block, int]]:
    """Merge adjacent blocks with the same destination, without crossing any of `block_starts`."""
    merged: list[tuple[Block, int]] = []
    for block, shard in zip(blocks, destinations, strict=True):
        if (block.shard, block.first_slot) in block_starts or merged[-1][1] != shard:
            merged.append((block, shard))
        else:
            previous = merged[-1][0]
            n_rows = previous.n_rows + block.n_rows
            n_bytes = previous.n_bytes + block.n_bytes
            merged[-1] = (previous._replace(n_rows=n_rows, n_bytes=n_bytes), shard)
    return merged


def _split_blocks(
    spark: SparkSession,
    layout: Layout,
    size: Column,
    width: int,
    max_blocks: int,
    blocks: Sequence[Block],
) -> list[Block]:
    """Split `blocks` into about `max_blocks` measured sub-blocks, reading only their files."""
    by_shard = _group_by_shard(blocks)
    files = [
        file
        for file in layout.files
        if any(
            file.first_slot - block.n_rows < block.first_slot < file.end_slot
            for block in by_shard.get(file.shard, ())
        )
    ]
    rows_df = read_shards(spark, replace(layout, files=files))
    sizes_df = _join_blocks(
        rows_df.select("shard", "slot", size.alias("size")), blocks, width, "inner"
    )
    step_sql = f"((n_rows - 1) DIV {max(max_blocks // len(blocks), 2)} + 1)"
    return _measure_blocks(sizes_df, f"slot - (slot - first_slot) % {step_sql}")


def _measure_blocks(sizes_df: DataFrame, block_start_sql: str) -> list[Block]:
    block_stats_df = grouped(
        sizes_df.selectExpr("shard", f"{block_start_sql} AS first_slot", "size"),
        ["shard", "first_slot"],
        n_rows="count(1)",
        n_bytes="coalesce(sum(size), 0)",
    )
    return sorted(Block(*row) for row in block_stats_df.collect())


def _join_blocks(
    rows_df: DataFrame,
    blocks: Sequence[Block] | Sequence[Transfer],
    width: int,
    how: str,
) -> DataFrame:
    """Join each row to its containing block. Blocks must not cross a multiple of `width` slots."""
    columns = ["block_shard", *blocks[0]._fields[1:]]
    blocks_df = rows_df.sparkSession.createDataFrame(
        pa.table(list(np.array(blocks).T), columns)
    )
    join_condition = f"""
        shard = block_shard AND slot DIV {width} = first_slot DIV {width}
        AND slot >= first_slot AND slot < first_slot + n_rows"""
    return rows_df.join(F.broadcast(blocks_df), F.expr(join_condition), how)
