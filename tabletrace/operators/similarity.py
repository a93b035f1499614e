"""Find one near-duplicate per set using MinHash locality-sensitive hashing (LSH).

Sets are candidates only if a band of their MinHash signatures matches (Broder, 1997). Candidates
are verified exactly, so there are no false positives. Sets that only share a few common tokens are
rarely compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

from pyspark.sql import DataFrame

from tabletrace.functions.arrays import let
from tabletrace.operators.columns import grouped, last_per_key
from tabletrace.operators.joins import prepare_join_side
from tabletrace.scratch import reliable_checkpoint, checkpointed_with

# False negative rate: the probability that two sets at the similarity threshold share no band.
MISS_RATE = 0.001
_BAND_HIT_RATE = 0.15

# Each LSH bucket is hashed into chunks of about `SETS_PER_CHUNK` sets. The search range grows by a
# factor of `CHUNK_GROWTH` per iteration. Both values affect performance only.
SETS_PER_CHUNK = 32
CHUNK_GROWTH = 8


def find_similar_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return `(id, partner, similarity)` for each set matched at Jaccard similarity >= `threshold`.

    `sets` is `(id, tokens)`, with unique IDs and non-empty arrays of distinct tokens. Exact
    duplicates are matched by digest, so they are never missed, and are deduplicated before the
    LSH search.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The similarity threshold must be above 0 and at most 1.")
    sets = reliable_checkpoint(
        sets.selectExpr("*", "sha2(to_json(sort_array(tokens)), 256) AS digest")
    )
    distinct_sets = reliable_checkpoint(
        grouped(sets, ["digest"], id="min(id)", twin="max(id)", tokens="first(tokens)")
    )
    duplicates = distinct_sets.where("id != twin").selectExpr(
        "digest", "id AS first", "twin"
    )
    matches = sets.join(duplicates, "digest").selectExpr(
        "id", "IF(id = first, twin, first) AS partner", "1D AS similarity"
    )
    search_sets = distinct_sets.selectExpr("id", "tokens", "id = twin AS is_asking")
    for new_matches in _search_matches(search_sets, threshold):
        matches = matches.unionByName(new_matches)
    return matches


def build_band_postings(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return `(id, is_asking, size, band, n_sets)` for each LSH band a set shares with others."""
    hashes_per_band = max(round(math.log(_BAND_HIT_RATE, min(threshold, 0.95))), 1)
    n_bands = math.ceil(
        math.log(MISS_RATE, 1 - min(threshold, 0.95) ** hashes_per_band)
    )
    minhash_sql = "array_min(transform(hashes, token -> xxhash64(token, band, draw)))"
    bands_sql = f"""transform(sequence(1, {n_bands}), band ->
        xxhash64(transform(sequence(1, {hashes_per_band}), draw -> {minhash_sql})))"""
    band_hashes_sql = let(
        "hashes", "transform(tokens, token -> xxhash64(token))", bands_sql
    )
    postings = reliable_checkpoint(
        _filter_by_shared_tokens(sets, threshold).selectExpr(
            "id",
            "is_asking",
            "size(tokens) AS size",
            f"explode({band_hashes_sql}) AS band",
        )
    )
    buckets = grouped(postings, ["band"], n_sets="count(1)").where("n_sets > 1")
    return postings.join(prepare_join_side(buckets), "band")


def _filter_by_shared_tokens(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Filter out sets with too few shared tokens to reach `threshold` with any other set."""
    set_tokens = sets.selectExpr("id", "explode(tokens) AS token")
    token_frequencies = grouped(
        set_tokens, ["token"], n_holders="count(1)", id="min(id)"
    )
    unshared_counts = grouped(
        token_frequencies.where("n_holders = 1"), ["id"], n_own="count(1)"
    )
    numerator = threshold.numerator
    denominator = threshold.denominator
    return sets.join(unshared_counts, "id", "left").where(
        f"{denominator} * (size(tokens) - coalesce(n_own, 0)) >= {numerator}L * size(tokens)"
    )


def _search_matches(sets: DataFrame, threshold: Fraction) -> Iterator[DataFrame]:
    """Yield the matches from each iteration, removing matched sets from the probe side.

    This avoids all-pairs comparisons in large clusters of near-duplicates. A set with no match
    scans each of its buckets in full.
    """
    postings = build_band_postings(sets, threshold).selectExpr(
        "*", f"ceil(n_sets / {SETS_PER_CHUNK}) AS n_chunks"
    )
    postings, metrics = checkpointed_with(
        postings, n_chunks="coalesce(max(n_chunks), 0)"
    )
    probes = postings.where("is_asking")
    band_index = postings.selectExpr(
        "band",
        "pmod(xxhash64(id), n_chunks) AS chunk",
        "id AS partner",
        "size AS partner_size",
    )
    size_filter = f"""{threshold.denominator}L * least(size, partner_size)
        >= {threshold.numerator}L * greatest(size, partner_size)"""
    start, stop = 0, CHUNK_GROWTH
    while start < metrics["n_chunks"]:
        chunks_sql = f"explode(sequence({start}, least({stop}, n_chunks) - 1)) AS chunk"
        candidates = (
            probes.where(f"n_chunks > {start}")
            .selectExpr("*", chunks_sql)
            .join(band_index, ["band", "chunk"])
            .where(f"id != partner AND {size_filter}")
            .select("id", "partner")
            .distinct()
        )
        matches = reliable_checkpoint(_select_best_matches(candidates, sets, threshold))
        yield matches
        probes = probes.join(matches, "id", "left_anti")
        start, stop = stop, stop * CHUNK_GROWTH


def _select_best_matches(
    candidates: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    overlaps = (
        candidates.join(sets.select("id", "tokens"), "id")
        .join(sets.selectExpr("id AS partner", "tokens AS partner_tokens"), "partner")
        .selectExpr(
            "id",
            "partner",
            "bigint(size(array_intersect(tokens, partner_tokens))) AS shared",
            "size(tokens) + size(partner_tokens) - shared AS either",
        )
    )
    matches = overlaps.where(
        f"{threshold.denominator} * shared >= {threshold.numerator} * either"
    )
    scored = matches.selectExpr("id", "partner", "shared / either AS similarity")
    return last_per_key(scored, ["id"], ["similarity", "partner"])
