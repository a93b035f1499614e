"""Resharding tests: min-cost flow against brute force, and the resulting shard files."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabletrace.llm.min_cost_flow import solve_min_cost_flow
from tabletrace.llm.resharding import Block, plan_transfers, reshard
from tabletrace.llm.shard_layout import load_layout, read_shards, build_table_layout
from tests.llm.corpora import table, add_conflicting_columns


def size():
    return F.expr("coalesce(octet_length(text), 0) + 1")


def get_shard_sizes(spark, layout, expected_rows: list[tuple]) -> dict[int, int]:
    """Return bytes per shard, asserting that all rows are present and slots are contiguous."""
    stored_rows = read_shards(spark, layout).collect()
    slots = defaultdict(list)
    sizes = Counter()
    assert Counter((row.doc_id, row.text) for row in stored_rows) == Counter(
        expected_rows
    )
    for row in stored_rows:
        slots[row.shard].append(row.slot)
        sizes[row.shard] += len((row.text or "").encode()) + 1
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return sizes


def test_min_cost_flow_matches_brute_force_assignment():
    rng = np.random.default_rng(0)
    for _ in range(150):
        sources = rng.integers(3, size=5)
        sinks = rng.integers(4, size=6)
        supplies = np.bincount(sources, minlength=3)
        capacities = np.bincount(sinks, minlength=4)
        costs = rng.integers(9, size=(3, 4))
        flows = solve_min_cost_flow(supplies, capacities, costs)
        assert flows.min() >= 0
        assert (flows.sum(axis=1) == supplies).all()
        assert (flows.sum(axis=0) <= capacities).all()
        assignments = np.array(list(permutations(sinks, 5)))
        assert (flows * costs).sum() == costs[sources, assignments].sum(axis=1).min()


def test_avoids_expensive_cross_zone_transfers():
    blocks = [Block(shard, slot, 1, 10) for shard in (0, 1) for slot in range(4)]
    zones = [0, 1, 1, 0]
    moves = plan_transfers(
        blocks, [1] * 4, lambda src, dst: (src != dst) + 9 * (zones[src] != zones[dst])
    )
    assert Counter((move.shard, move.new_shard) for move in moves) == {
        (0, 3): 2,
        (1, 2): 2,
    }


def test_adding_and_removing_shards_moves_only_excess_data(
    spark, tmp_path, either_size
):
    rng = random.Random(0)
    path = str(tmp_path / "odd name+%20")
    rows = [(n, "é" * rng.randrange(50)) for n in range(1200)]
    table(spark, rows).repartition(12).write.parquet(path)
    old_layout = build_table_layout(spark, path, 3)
    total = sum(get_shard_sizes(spark, old_layout, rows).values())

    grown = reshard(spark, old_layout, [1] * 4, size(), str(tmp_path / "grown"))
    assert get_shard_sizes(spark, grown.layout, rows) == pytest.approx(
        dict.fromkeys(range(4), total / 4), abs=150
    )
    assert sum(move.n_bytes for move in grown.transfers) == pytest.approx(
        total / 4, abs=150
    )
    assert len(set(old_layout.files) & set(grown.layout.files)) >= 6

    saved_layout = load_layout(spark, str(tmp_path / "grown"))
    shrunk = reshard(
        spark, saved_layout, [1, 0, 3], size(), str(tmp_path / "shrunk"), max_blocks=200
    )
    assert get_shard_sizes(spark, shrunk.layout, rows) == pytest.approx(
        {0: total / 4, 2: total * 3 / 4}, abs=600
    )
    assert sum(move.n_bytes for move in shrunk.transfers) == pytest.approx(
        total / 2, abs=600
    )
    assert sum(get_shard_sizes(spark, old_layout, rows).values()) == total


@pytest.mark.parametrize(("n_rows", "max_blocks"), [(100_000, 1 << 15), (600, 20)])
def test_adjacent_large_rows_are_spread_across_shards(
    spark, tmp_path, n_rows, max_blocks
):
    rows = [(n, "x" * (100_000 if 300 <= n < 324 else n % 3)) for n in range(n_rows)]
    table(spark, rows).coalesce(1).write.parquet(f"{tmp_path}/in")
    old_layout = build_table_layout(spark, f"{tmp_path}/in", 1)
    result = reshard(
        spark, old_layout, [1] * 5, size(), f"{tmp_path}/out", max_blocks=max_blocks
    )
    sizes = get_shard_sizes(spark, result.layout, rows)
    assert sizes == pytest.approx(
        dict.fromkeys(range(5), sum(sizes.values()) / 5), abs=100_000
    )
    single_row_blocks = [Block(0, slot, 1, len(text) + 1) for slot, text in rows]
    moves = plan_transfers(single_row_blocks, [1] * 5)
    for shard in range(1, 5):
        assert sizes[shard] == sum(
            move.n_bytes for move in moves if move.new_shard == shard
        )


def test_rounding_errors_do_not_accumulate_in_last_shard():
    moves = plan_transfers([Block(0, slot, 1, 100) for slot in range(38)], [1] * 16)
    n_rows = Counter(move.new_shard for move in moves)
    assert {n_rows[shard] for shard in range(1, 16)} == {2, 3}


def test_resharding_balanced_shards_is_a_noop(spark, tmp_path):
    table(spark, [(n, "x") for n in range(8)]).coalesce(1).repartition(2).write.parquet(
        f"{tmp_path}/in"
    )
    old_layout = build_table_layout(spark, f"{tmp_path}/in", 2)
    result = reshard(spark, old_layout, [1, 1], size(), f"{tmp_path}/out")
    assert (result.layout, result.transfers) == (old_layout, [])


@pytest.mark.parametrize(
    "rows", [[], [(None, None), (1, ""), (1, ""), (2, "x" * 500_000)]]
)
def test_handles_edge_case_rows_conflicting_columns_and_empty_input(
    spark, tmp_path, rows
):
    input_df = add_conflicting_columns(
        table(spark, rows), "shard", "Slot", "size", "row", "uri", "_metadata"
    )
    input_df.write.parquet(f"{tmp_path}/in")
    result = reshard(
        spark,
        build_table_layout(spark, f"{tmp_path}/in", 1),
        [1] * 16,
        size(),
        f"{tmp_path}/out",
    )
    assert set(get_shard_sizes(spark, result.layout, rows)) <= set(range(16))
