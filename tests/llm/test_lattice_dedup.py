"""Embedding deduplication tests: the E8 decoder, and near-duplicate pairs against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from tabletrace.llm.e8 import ROOTS, LatticeHash, nearest_points
from tabletrace.llm.lattice_dedup import find_near_duplicate_vectors
from tests.llm.corpora import find_connected_components, table, add_conflicting_columns
from tests.support import assert_rows

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_pairs_with_cosines(
    cosines: np.ndarray, n_dimensions: int = 64
) -> tuple[np.ndarray, np.ndarray]:
    base, noise = np.random.default_rng(1).normal(size=(2, len(cosines), n_dimensions))
    base = normalize_vectors(base)
    orthogonal = normalize_vectors(
        noise - (noise * base).sum(axis=1, keepdims=True) * base
    )
    return (
        base,
        cosines[:, None] * base + np.sqrt(1 - cosines[:, None] ** 2) * orthogonal,
    )


def test_decoder_returns_nearest_lattice_points():
    points = np.random.default_rng(0).normal(size=(500, 8)) * 3
    decoded = nearest_points(points)
    assert len(ROOTS) == 240
    assert (decoded.sum(axis=1) % 2 == 0).all()
    assert (decoded % 1 == decoded[:, :1] % 1).all()
    assert ((points - decoded) @ ROOTS.T <= 1).all()


@pytest.mark.parametrize(
    ("cosine", "n_dimensions", "n_vectors"),
    [(0.9, 64, 1000), (0.9, 5, 1000), (0.97, 384, 1000), (0.9, 64, 10**9)],
)
def test_tuned_hash_tables_have_high_recall_at_threshold(
    cosine, n_dimensions, n_vectors
):
    lattice = LatticeHash.tuned(cosine, n_vectors)
    left, right = map(
        lattice.cells, generate_pairs_with_cosines(np.full(400, cosine), n_dimensions)
    )
    collisions = [
        (a == b[:, :1]) | (b == a[:, :1]) for a, b in zip(left, right, strict=True)
    ]
    assert np.any(collisions, axis=(0, 2)).mean() > 0.92


def test_near_duplicates_have_no_false_positives_and_high_recall(spark, as_if_large):
    near_threshold = np.vstack(
        generate_pairs_with_cosines(np.linspace(0.88, 0.92, 400))
    )
    cluster = (
        near_threshold[0] * -7 + np.random.default_rng(2).normal(size=(150, 64)) * 0.08
    )
    vectors = np.vstack([near_threshold, cluster, cluster[:20]]).astype(np.float32)
    is_similar = (
        normalize_vectors(vectors.astype(float))
        @ normalize_vectors(vectors.astype(float)).T
        >= 0.9
    )
    n_links = is_similar.sum(axis=1) - 1
    components = find_connected_components(
        range(len(vectors)), np.argwhere(is_similar).tolist()
    )

    df = table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    actual = np.array(sorted(find_near_duplicate_vectors(df, block_rows=32).collect()))
    assert (actual[:, 1] <= n_links).all()
    assert actual[:800, 1].sum() >= 0.9 * n_links[:800].sum() > 0
    assert (actual[800:, 1] == 169).all()
    for vec_id, _, component_id, kept in actual[actual[:, 1] == n_links]:
        assert (component_id, kept) == (
            components[vec_id],
            vec_id == components[vec_id],
        )


def test_handles_invalid_vectors_transitive_matches_duplicates_and_conflicting_columns(
    spark,
):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ] * 2
    chain = [(20 + n, [3e38 * np.cos(n / 4), 3e38 * np.sin(n / 4)]) for n in range(4)]
    id_edge_cases = [(30, [1.0, 0.0, 0.0]), (30, [1.0, 0.0, 0.0]), (None, [1.0, 0.0])]
    df = table(spark, [*enumerate(invalid), *chain, *id_edge_cases], VECTOR_SCHEMA)
    assert_rows(
        find_near_duplicate_vectors(
            add_conflicting_columns(df, "value", "digest", "kept", "n_links")
        ),
        [(n, 0, n, True) for n in range(12)]
        + [
            (20, 1, 20, True),
            (21, 2, 20, False),
            (22, 2, 20, False),
            (23, 1, 20, False),
        ]
        + [(30, 1, 30, True), (30, 1, 30, True), (None, 0, None, True)],
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_vectors(table(spark, [], VECTOR_SCHEMA)).count() == 0
