"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tabletrace.llm.jaccard_join import (
    drop_near_duplicates,
    cluster_by_jaccard,
    count_overlaps,
)
from tabletrace.llm.tiles import link_blocks
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    documents,
    apply_random_edits,
    generate_prose,
    table,
    add_conflicting_columns,
)
from tests.support import assert_rows


def brute_force_jaccard_join(
    texts: list[str | None], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap)
    ]
    components = find_connected_components(range(len(shingle_sets)), edges)
    degrees = Counter(np.ravel(edges).tolist())
    return [
        (n, len(shingles), components[n], degrees[n])
        for n, shingles in enumerate(shingle_sets)
    ]


@pytest.mark.parametrize("n_rows", [1, 5, 120])
def test_sparse_overlap_counts_match_dense_matrix_product(n_rows):
    densities = np.geomspace(0.002, 1, 300)
    left, right = (
        np.random.default_rng(n).random((n_rows + n, 300)) < densities for n in range(2)
    )
    packed = (
        pa.array([np.flatnonzero(row).tobytes() for row in block])
        for block in (left, right)
    )
    assert (count_overlaps(*packed) == left.astype(int) @ right.T).all()


@pytest.mark.parametrize(
    ("n_words", "percent", "block_rows"), [(4, 85, 8), (5, 80, 1024), (1, 50, 16)]
)
def test_clusters_and_link_counts_match_brute_force(
    spark, as_if_large, n_words, percent, block_rows
):
    base_text = generate_prose(1, 200)
    passage = generate_prose(2, 120)
    long_text = generate_prose(3, 20_000)
    unique_words = [f"w{n}" for n in range(400)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(apply_random_edits(base_text, seed, seed % 7) for seed in range(90)),
        *(f"{generate_prose(seed, seed - 100)} {passage}" for seed in range(100, 140)),
        *(" ".join(unique_words[start : start + 100]) for start in range(0, 200, 5)),
        # With four-word shingles, the first two of these have a Jaccard similarity of exactly 85%.
        *(" ".join(unique_words[300 : 300 + size]) for size in (23, 20, 19)),
        *(generate_prose(seed, 50) for seed in range(200, 220)),
        long_text,
        apply_random_edits(long_text, 0, 300),
    ]
    random.Random(0).shuffle(texts)
    df = documents(spark, texts)
    expected = brute_force_jaccard_join(texts, n_words, percent)
    link_counts_df = cluster_by_jaccard(
        df, n_words, percent, count_links=True, block_rows=block_rows
    )
    assert_rows(link_counts_df.drop("text_hash"), expected)
    clusters_df = cluster_by_jaccard(df, n_words, percent, block_rows=block_rows)
    assert_rows(clusters_df.drop("text_hash"), [row[:3] for row in expected])


def test_large_near_duplicate_cluster_needs_about_one_tile_per_block(
    spark, monkeypatch
):
    tile_counts = []

    def link_blocks_spy(items, block_pairs, compare):
        tile_counts.append(block_pairs.count())
        return link_blocks(items, block_pairs, compare)

    monkeypatch.setattr("tabletrace.llm.jaccard_join.link_blocks", link_blocks_spy)
    base_text = generate_prose(1, 150)
    clusters_df = cluster_by_jaccard(
        documents(spark, (f"{base_text} copy{n}" for n in range(4000))), block_rows=20
    )
    assert_rows(clusters_df.select("component_id"), [(0,)] * 4000)
    assert sum(tile_counts) <= 4000 / 20


def test_handles_null_ids_duplicate_ids_and_column_conflicts(spark):
    docs = [
        (None, "a b"),
        (3, "a b"),
        (3, "a b"),
        (3, "c"),
        (2, "A  b"),
        (5, None),
        (5, None),
    ]
    docs = add_conflicting_columns(
        table(spark, docs), "size", "component_id", "document", "place"
    )
    assert_rows(
        cluster_by_jaccard(docs, count_links=True).drop("text_hash"),
        [
            (None, 1, None, 0),
            (2, 1, 2, 2),
            (3, 1, 3, 0),
            *[(3, 1, 2, 2), (5, 0, 5, 0)] * 2,
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [(None, "a b"), (2, "A  b"), (3, "c"), (5, None)],
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(table(spark, [])).count() == 0
