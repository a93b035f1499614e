"""Blocked pairwise comparison of items, and clustering of the resulting links.

An *item* is a distinct value with a unique id `item`. It represents `copies` rows, and its `node`
is the minimum id among them. Likely matches share the blocking key `family`, and each family is
split into blocks of bounded size. A *tile* is a block paired with itself or with another block.

Each tile is compared in one matrix product. It emits link counts and a spanning forest, one row
per item, so the pairs in a large cluster of near-duplicates are never materialised as rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabletrace.operators.columns import grouped
from tabletrace.operators.components import connected_components
from tabletrace.operators.joins import prepare_join_side
from tabletrace.operators.parallelism import repartition_fixed
from tabletrace.scratch import checkpoint_and_clean_shuffles
from tabletrace.workers import Batches, map_batches

# Takes the `value` arrays of two blocks and returns a boolean matrix of the linked pairs.
CompareFunction = Callable[[pa.Array, pa.Array], np.ndarray]

_LINK_COLUMNS = ("item", "node", "root", "n_links")
_RELAYS = 128


def assign_blocks(items: DataFrame, load_sql: str) -> DataFrame:
    """Add a `block` column. `load_sql` gives the fraction of a block that an item occupies.

    The blocks of a multi-block family form a binary tree; `parent` is null for other families.
    """
    block_counts = grouped(items, ["family"], n_blocks=f"ceil(sum({load_sql}))")
    bucket_sql = "pmod(xxhash64(item), n_blocks)"
    return items.join(
        prepare_join_side(block_counts.where("n_blocks > 1")), "family", "left"
    ).selectExpr(
        "* EXCEPT (n_blocks)",
        f"xxhash64(family, {bucket_sql}) AS block",
        f"IF(n_blocks > 1, xxhash64(family, {bucket_sql} DIV 2), NULL) AS parent",
    )


def link_blocks(
    items: DataFrame, block_pairs: DataFrame, compare: CompareFunction
) -> DataFrame:
    """Compare items within each block and across the distinct `(block, other)` of `block_pairs`.

    Returns one `(item, node, root, n_links)` row per linked item per tile. Blocks may be empty.
    """
    blocks = grouped(
        items, ["block"], members="collect_list(struct(item, node, copies, value))"
    )
    # Salt the join to avoid skew: a block in many pairs is first replicated across several tasks.
    salted_pairs = checkpoint_and_clean_shuffles(block_pairs).selectExpr(
        "struct(block, other) AS tile",
        f"stack(2, block, other % {_RELAYS}, other, block % {_RELAYS}) AS (block, relay)",
    )
    salted_blocks = (
        salted_pairs.select("block", "relay").distinct().join(blocks, "block")
    )
    joined = salted_pairs.join(
        repartition_fixed(salted_blocks, "block", "relay"), ["block", "relay"]
    )
    tile_sides = grouped(joined, ["tile"], halves="collect_list(members)")
    cross_tiles = tile_sides.where("size(halves) = 2").selectExpr(
        "halves[0]", "halves[1]"
    )
    diagonal_tiles = blocks.where("size(members) > 1").selectExpr(
        "members", "slice(members, 1, 0)"
    )
    tiles = cross_tiles.union(diagonal_tiles).toDF("members", "partners")
    schema = ", ".join(f"{name} BIGINT" for name in _LINK_COLUMNS)
    return checkpoint_and_clean_shuffles(
        map_batches(tiles, partial(_compare_tiles, compare), schema)
    )


def group_linked_nodes(links: DataFrame) -> DataFrame:
    """Return `(node, group_id, group_size)` for each node that is linked to another node."""
    edges = links.where("node != root").selectExpr("root AS source", "node AS target")
    return connected_components(edges.distinct())


def cluster_linked_items(items: DataFrame, links: DataFrame) -> DataFrame:
    """Return `(digest, n_links, component_id)` for items with an exact duplicate or a link."""
    link_counts = grouped(links, ["item"], n_linked="sum(n_links)")
    clusters = (
        items.join(link_counts, "item", "left")
        .where("copies > 1 OR n_linked > 0")
        .join(group_linked_nodes(links), "node", "left")
        .selectExpr(
            "digest",
            "copies - 1 + coalesce(n_linked, 0) AS n_links",
            "coalesce(group_id, node) AS component_id",
        )
    )
    return prepare_join_side(clusters)


def _compare_tiles(compare: CompareFunction, batches: Batches) -> Batches:
    for batch in batches:
        summaries = []
        for members, partners in zip(*batch.columns, strict=True):
            is_diagonal = not len(partners)
            left = members.values
            right = (members if is_diagonal else partners).values
            is_linked = compare(left.field("value"), right.field("value"))
            src, dst = np.nonzero(np.triu(is_linked, 1) if is_diagonal else is_linked)
            if src.size and is_diagonal:
                summaries.append(_summarize_links(left, src, dst))
            elif src.size:
                summaries.append(
                    _summarize_links(
                        pa.concat_arrays([left, right]), src, dst + len(left)
                    )
                )
        if summaries:
            yield pa.record_batch(list(np.hstack(summaries)), names=_LINK_COLUMNS)


def _summarize_links(
    items: pa.StructArray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the `_LINK_COLUMNS` values for the `items` that have at least one link."""
    item, node, copies = (
        items.field(name).to_numpy() for name in ("item", "node", "copies")
    )
    n_links = np.bincount(src, copies[dst], len(items))
    n_links += np.bincount(dst, copies[src], len(items))
    roots = node[_find_component_roots(len(items), src, dst)]
    return np.stack([item, node, roots, n_links.astype(np.int64)])[:, n_links > 0]


def _find_component_roots(n_items: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the lowest index in each item's connected component within the tile."""
    roots = np.arange(n_items)
    while src.size:
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((ancestors := roots[roots]) != roots).any():
            roots = ancestors
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots
