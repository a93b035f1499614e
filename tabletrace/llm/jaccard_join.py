"""An exact self-join of documents by the Jaccard similarity of their word n-grams.

The pairwise overlaps are the product of the document by n-gram matrix with its transpose. It is
computed block by block, and bounds derived from set sizes prune nearly all of it:

- a row that shares too few n-grams with the whole corpus is dropped;
- two blocks are compared only if their rows pass the prefix (rarest n-grams) and size filters;
- a pair is linked only if its accumulated overlap reaches the threshold for its two set sizes.

Identical sets are deduplicated before multiplying. A large cluster of near-duplicates is first
linked along a spanning tree of its blocks, and rows connected this way are not multiplied again, so
its cost is linear. N-grams are compared by hash: 64 bits for set sizes, 48 for overlaps, which
miscounts by one in under a millionth of the pairs of 15,000-word documents.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletrace.llm.batches import sizes_to_offsets, unpack_numbers, sanitize_text
from tabletrace.llm.incidence import COLUMN_DTYPE, build_incidence_rows
from tabletrace.llm.tiles import (
    link_blocks,
    cluster_linked_items,
    group_linked_nodes,
    assign_blocks,
)
from tabletrace.operators.columns import grouped
from tabletrace.operators.joins import prepare_join_side
from tabletrace.scratch import checkpoint_and_clean_shuffles

_ENTRIES_PER_BLOCK_ROW = 256
# A column that fills more than this fraction of a tile is cheaper to multiply densely.
_DENSITY_THRESHOLD = 1 / 256
_CELLS_PER_BATCH = 1 << 21


def cluster_by_jaccard(
    documents: DataFrame,
    n_words: int = 5,
    percent: int = 80,
    count_links: bool = False,
    block_rows: int = 1024,
) -> DataFrame:
    """Return `(doc_id, n_shingles, component_id, text_hash)` for every row of `documents`.

    A document is represented by its distinct shingles of `n_words` words, with A-Z lowercased; a
    shorter text is a single shingle. Two documents are linked if their intersection is at least
    `percent` of their union. `component_id` is the minimum id in the connected component. The
    result is exact, and `block_rows` only bounds task memory. `count_links` adds `n_links`, the
    number of other rows linked to each row, which requires multiplying all blocks of a
    near-duplicate cluster.

    A text that is null or has no words has no links. Texts are never truncated. Duplicate rows are
    all returned and link to each other; rows with the same id and different texts are compared
    separately and distinguished by `text_hash`. A row with a null id has no links and a null
    component. Empty input gives empty output, and other columns are ignored.
    """
    if n_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "Shingles need a word, and the similarity must be 1 to 100 percent."
        )
    incidence = checkpoint_and_clean_shuffles(
        build_incidence_rows(documents, n_words, percent)
    )
    can_match = F.expr("family IS NOT NULL AND doc_id IS NOT NULL")
    candidates = incidence.where(can_match)
    shingle_sets = grouped(
        candidates,
        ["digest", "size", "family", "prefix"],
        item="min(item)",
        node="min(doc_id)",
        copies="count(1)",
    )
    shingle_sets = checkpoint_and_clean_shuffles(shingle_sets)
    load_expr = f"greatest(1, size / {_ENTRIES_PER_BLOCK_ROW}) / {block_rows}"
    values = candidates.selectExpr("item", "struct(size, shared) AS value")

    def find_links(blocked: DataFrame, block_pairs: DataFrame) -> DataFrame:
        return link_blocks(
            blocked.join(values, "item"), block_pairs, partial(_are_similar, percent)
        )

    blocked, links = (
        assign_blocks(shingle_sets, load_expr).selectExpr("*", "block AS side"),
        [],
    )
    multi_block_sets = blocked.where("parent IS NOT NULL")
    if not count_links and not multi_block_sets.isEmpty():
        tree_edges = multi_block_sets.where("block != parent").selectExpr(
            "block", "parent AS other"
        )
        links.append(find_links(multi_block_sets, tree_edges.distinct()))
        blocked = _reblock_by_component(shingle_sets, links[0], load_expr)
    links.append(find_links(blocked, _find_candidate_block_pairs(blocked, percent)))

    matched = candidates.join(
        cluster_linked_items(shingle_sets, reduce(DataFrame.union, links)),
        "digest",
        "left",
    )
    return matched.unionByName(
        incidence.where(~can_match), allowMissingColumns=True
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "text_hash",
        *(["coalesce(n_links, 0) AS n_links"] if count_links else []),
    )


def drop_near_duplicates(
    documents: DataFrame, n_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate cluster, with all its columns.

    Rows with the same id and text are deduplicated. Rows with a null id belong to no cluster and
    are all kept, as are texts with no words.
    """
    clusters = cluster_by_jaccard(documents, n_words, percent)
    keyed_docs = documents.where("doc_id IS NOT NULL").select(
        "doc_id",
        F.xxhash64(sanitize_text("text")).alias("text_hash"),
        F.struct("*").alias("document"),
    )
    # Use a window rather than an aggregate, so that the texts are shuffled and sorted only once.
    row_number_expr = (
        "row_number() OVER (PARTITION BY doc_id, text_hash ORDER BY text_hash) AS place"
    )
    canonical_docs = keyed_docs.join(
        clusters.where("doc_id = component_id"), ["doc_id", "text_hash"], "semi"
    )
    deduplicated = canonical_docs.selectExpr("document", row_number_expr).where(
        "place = 1"
    )
    return deduplicated.select("document.*").union(documents.where("doc_id IS NULL"))


def count_overlaps(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Multiply two blocks of sparse binary rows, each row a packed list of column indices."""
    (left_columns, left_rows), (right_columns, right_rows) = _sort_entries_by_column(
        left
    ), _sort_entries_by_column(right)
    overlaps = np.zeros((len(left), len(right)), np.int64)
    columns, n_left = np.unique(left_columns, return_counts=True)
    right_starts = np.searchsorted(right_columns, columns)
    n_right = np.searchsorted(right_columns, columns, side="right") - right_starts
    left_starts = sizes_to_offsets(n_left)[:-1]
    n_products = n_left * n_right
    is_dense = n_products > _DENSITY_THRESHOLD * overlaps.size

    dense_columns = np.flatnonzero(is_dense)
    panel_width = max(_CELLS_PER_BATCH // max(overlaps.shape), 1)
    for panel in np.split(
        dense_columns, range(panel_width, len(dense_columns), panel_width)
    ):
        left_panel = _to_dense_matrix(
            len(left), left_rows, left_starts[panel], n_left[panel]
        )
        right_panel = _to_dense_matrix(
            len(right), right_rows, right_starts[panel], n_right[panel]
        )
        overlaps += (left_panel @ right_panel.T).astype(np.int64)

    sparse_columns = np.flatnonzero(~is_dense & (n_products > 0))
    batch_ids = sizes_to_offsets(n_products[sparse_columns])[:-1] // _CELLS_PER_BATCH
    for start, stop in pairwise(
        [*np.unique(batch_ids, return_index=True)[1], len(sparse_columns)]
    ):
        batch = sparse_columns[start:stop]
        entry_columns = np.repeat(batch, n_left[batch])
        left_indices = np.repeat(
            left_rows[_concat_ranges(left_starts[batch], n_left[batch])],
            n_right[entry_columns],
        )
        right_indices = right_rows[
            _concat_ranges(right_starts[entry_columns], n_right[entry_columns])
        ]
        np.add.at(overlaps.ravel(), left_indices * len(right) + right_indices, 1)
    return overlaps


def _reblock_by_component(
    shingle_sets: DataFrame, links: DataFrame, load_expr: str
) -> DataFrame:
    """Reassign sets to blocks. A `side` is a large connected component of `links`, or one block."""
    with_components = shingle_sets.join(group_linked_nodes(links), "node", "left")
    loads = grouped(
        with_components.where("group_id IS NOT NULL"),
        ["group_id"],
        load=f"sum({load_expr})",
    )
    large_components = loads.where("load > 0.5").selectExpr(
        "group_id", "xxhash64('side', group_id) AS side"
    )
    with_sides = with_components.withColumn(
        "group_id", F.coalesce("group_id", "node")
    ).join(prepare_join_side(large_components), "group_id", "left")
    regrouped = checkpoint_and_clean_shuffles(
        with_sides.withColumn("family", F.coalesce("side", "family"))
    )
    return assign_blocks(regrouped, load_expr).withColumn(
        "side", F.coalesce("side", "block")
    )


def _find_candidate_block_pairs(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return block pairs on different sides that share a prefix n-gram and pass the size filter."""
    entries = shingle_sets.selectExpr(
        "side", "block", "size", "explode(prefix) AS ngram"
    )
    postings = grouped(
        entries, ["ngram", "side", "block"], least="min(size)", most="max(size)"
    )
    ngram_flags = grouped(entries, ["ngram"], is_contested="min(side) < max(side)")
    postings = checkpoint_and_clean_shuffles(
        postings.join(ngram_flags.where("is_contested"), "ngram", "semi")
    )
    other_postings = postings.toDF(
        "ngram", "other_side", "other", "other_least", "other_most"
    )
    # Pair sides first, so that the blocks of one large side are never joined with each other.
    return (
        postings.join(other_postings.select("ngram", "other_side").distinct(), "ngram")
        .where("side < other_side")
        .join(other_postings, ["ngram", "other_side"])
        .where(
            f"100 * most >= {percent} * other_least AND 100 * other_most >= {percent} * least"
        )
        .select("block", "other")
        .distinct()
    )


def _are_similar(
    percent: int, left: pa.StructArray, right: pa.StructArray
) -> np.ndarray:
    overlaps = count_overlaps(left.field("shared"), right.field("shared"))
    size_sums = np.add.outer(
        left.field("size").to_numpy(), right.field("size").to_numpy()
    )
    return (100 + percent) * overlaps >= percent * size_sums


def _sort_entries_by_column(block: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the column and row indices of every entry, sorted by column."""
    columns, offsets = unpack_numbers(block, COLUMN_DTYPE)
    order = columns.argsort()
    return columns[order], np.repeat(np.arange(len(block)), np.diff(offsets))[order]


def _to_dense_matrix(
    n_rows: int, rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    matrix = np.zeros((n_rows, len(starts)), np.float32)
    matrix[
        rows[_concat_ranges(starts, lengths)],
        np.repeat(np.arange(len(starts)), lengths),
    ] = 1
    return matrix


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by `starts` and `lengths`."""
    offsets = sizes_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
