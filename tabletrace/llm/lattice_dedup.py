"""Near-duplicate embedding detection using lattice hashing, verified by exact cosine similarity.

Identical vectors are deduplicated before hashing. Candidate generation shuffles only cell ids and
block ids. Vectors in dense cells are grouped into blocks first, so that a large cluster of
near-duplicates is compared as a few blocks; every other vector is a singleton block.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tabletrace.llm.e8 import LatticeHash
from tabletrace.llm.tiles import link_blocks, cluster_linked_items, assign_blocks
from tabletrace.operators.columns import grouped
from tabletrace.operators.joins import prepare_join_side
from tabletrace.scratch import checkpoint_and_clean_shuffles, checkpointed_with
from tabletrace.workers import Batches, map_batches

_DENSE_CELL_THRESHOLD = 8
_N_DENSE_CELL_TABLES = 8
_VECTOR_BATCH_SIZE = 1024

_IS_FINITE_NONZERO = """
    forall(value, x -> x IS NOT NULL AND abs(x) < double('inf')) AND exists(value, x -> x != 0)"""
_DIGEST = "named_struct('low', xxhash64(value), 'high', xxhash64(size(value), value))"


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    lattice: LatticeHash | None = None,
    block_rows: int = 512,
) -> DataFrame:
    """Return `(vec_id, n_links, component_id, kept)` for every row of `embeddings`.

    Two vectors are compared if one hashes to or probes the other's home cell in any hash table,
    and linked if their double-precision cosine similarity is at least `min_cosine`. There are no
    false positives; see `LatticeHash.tuned` for recall. `component_id` is the minimum id in the
    connected component, and the vector with that id is `kept`.

    A vector that is null, empty or zero, or contains a null or non-finite value, has no links, and
    vectors of different dimensions never link. Duplicate rows are all returned and link to each
    other. A row with a null id has no links, has a null component and is kept. Empty input gives
    empty output, and other columns are ignored.
    """
    if not 0 < min_cosine < 1:
        raise ValueError("The least cosine must lie between 0 and 1.")
    with_digests = embeddings.selectExpr(
        "CAST(vec_id AS BIGINT)", "embedding AS value"
    ).selectExpr(
        "*",
        f"IF(vec_id IS NOT NULL AND {_IS_FINITE_NONZERO}, {_DIGEST}, NULL) AS digest",
    )
    vectors = grouped(
        with_digests.where("digest IS NOT NULL"),
        ["digest"],
        value="first(value)",
        node="min(vec_id)",
        copies="count(1)",
    )
    vectors = vectors.selectExpr("*", "monotonically_increasing_id() AS item")
    vectors, metrics = checkpointed_with(vectors, n_vectors="count(1)")
    lattice = lattice or LatticeHash.tuned(min_cosine, metrics["n_vectors"])

    blocked = checkpoint_and_clean_shuffles(
        assign_blocks(_assign_blocking_keys(vectors, lattice), f"1 / {block_rows}")
    )
    links = link_blocks(
        blocked,
        _find_candidate_block_pairs(blocked, lattice),
        partial(_are_similar, min_cosine),
    )
    return (
        with_digests.join(cluster_linked_items(vectors, links), "digest", "left")
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .selectExpr("*", "vec_id <=> component_id AS kept")
    )


def _assign_blocking_keys(vectors: DataFrame, lattice: LatticeHash) -> DataFrame:
    """Set the blocking key `family` to each vector's largest dense home cell, or else its item id."""
    coarse_lattice = replace(
        lattice, n_tables=min(lattice.n_tables, _N_DENSE_CELL_TABLES), n_probes=0
    )
    home_cells = _probe_cells(vectors, "item", coarse_lattice)
    dense_cells = prepare_join_side(
        home_cells.groupBy("cell").count().where(f"count >= {_DENSE_CELL_THRESHOLD}")
    )
    blocking_keys = grouped(
        home_cells.join(dense_cells, "cell"),
        ["item"],
        crowd="max(struct(count, cell)).cell",
    )
    return vectors.join(blocking_keys, "item", "left").selectExpr(
        "item", "node", "copies", "value", "coalesce(crowd, item) AS family"
    )


def _find_candidate_block_pairs(blocked: DataFrame, lattice: LatticeHash) -> DataFrame:
    """Return block pairs in which one block hashes to or probes a home cell of the other."""
    probes = grouped(
        _probe_cells(blocked, "block", lattice),
        ["cell", "block"],
        is_home="max(is_home)",
    )
    home_cells = probes.where("is_home").selectExpr("cell", "block AS host")
    return (
        probes.join(home_cells, "cell")
        .where("block < host OR (block > host AND NOT is_home)")
        .selectExpr("least(block, host) AS block", "greatest(block, host) AS other")
        .distinct()
    )


def _probe_cells(vectors: DataFrame, key: str, lattice: LatticeHash) -> DataFrame:
    schema = f"{key} BIGINT, cell BIGINT, is_home BOOLEAN"
    return map_batches(
        vectors.select(key, "value"), partial(_hash_vectors, key, lattice), schema
    )


def _hash_vectors(key: str, lattice: LatticeHash, batches: Batches) -> Batches:
    for batch in batches:
        dims = pc.list_value_length(batch["value"])
        for dim in dims.unique():
            same_dim_batch = batch.filter(pc.equal(dims, dim))
            for start in range(0, len(same_dim_batch), _VECTOR_BATCH_SIZE):
                chunk = same_dim_batch.slice(start, _VECTOR_BATCH_SIZE)
                keys = np.repeat(chunk[key].to_numpy(), 1 + lattice.n_probes)
                is_home = np.arange(len(keys)) % (1 + lattice.n_probes) == 0
                for cells in lattice.cells(_normalize_vectors(chunk["value"])):
                    yield pa.record_batch(
                        {key: keys, "cell": cells.ravel(), "is_home": is_home}
                    )


def _scale_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Stack vectors into a matrix, scaling each exactly by a power of two so no square overflows."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    matrix = _scale_vectors(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _are_similar(
    min_cosine: float, left: pa.ListArray, right: pa.ListArray
) -> np.ndarray:
    left_matrix = _scale_vectors(left)
    right_matrix = _scale_vectors(right)
    norms = np.outer(
        np.linalg.norm(left_matrix, axis=1), np.linalg.norm(right_matrix, axis=1)
    )
    return left_matrix @ right_matrix.T / norms >= min_cosine
