"""Tests for set similarity search, validated against a brute-force pairwise comparison."""

from __future__ import annotations

from fractions import Fraction
from random import Random

import pytest

from tabletrace.graph.queries import redundant_datasets
from tabletrace.operators.similarity import build_band_postings, find_similar_sets
from tabletrace.plain_sql import with_dependencies
from tests.support import connect_duckdb


def assert_finds_all_matches(
    matches: list, sets: dict[str, set], threshold: Fraction
) -> None:
    def jaccard(left_id: str, right_id: str) -> Fraction:
        return Fraction(
            len(sets[left_id] & sets[right_id]), len(sets[left_id] | sets[right_id])
        )

    expected_ids = [
        a for a in sets if any(a != b and jaccard(a, b) >= threshold for b in sets)
    ]
    assert expected_ids
    assert sorted(row[0] for row in matches) == sorted(expected_ids)
    for left_id, right_id, score in matches:
        assert left_id != right_id
        assert jaccard(left_id, right_id) >= threshold
        assert score == float(jaccard(left_id, right_id))


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
def test_similar_sets_match_brute_force(spark, threshold):
    rng = Random(2)
    tokens = [f"t{i}" for i in range(14)]
    sets = {
        f"random{n}": set(rng.sample(tokens, rng.randint(1, 8))) for n in range(200)
    }
    sets |= {f"equal{n}": {"a", "b"} for n in range(50)}
    sets |= {f"near{n}": {*tokens, f"own{n}"} for n in range(400)}
    sets |= {f"far{n}": {*tokens[:4], f"other{n}"} for n in range(100)}
    rows = [(set_id, sorted(members)) for set_id, members in sets.items()]
    matches_df = find_similar_sets(
        spark.createDataFrame(rows, "id STRING, tokens ARRAY<STRING>"), threshold
    )
    assert_finds_all_matches(matches_df.collect(), sets, threshold)


def test_dissimilar_sets_with_shared_vocabulary_yield_few_candidate_pairs(spark):
    rng = Random(1)
    tokens = [f"t{i}" for i in range(60)]
    rows = [(n, rng.sample(tokens, 15), True) for n in range(2000)]
    sets_df = spark.createDataFrame(
        rows, "id INT, tokens ARRAY<STRING>, is_asking BOOLEAN"
    )
    n_pairs = (
        build_band_postings(sets_df, Fraction(4, 5))
        .selectExpr("sum(n_sets - 1) / 2")
        .first()[0]
    )
    assert n_pairs < len(rows)


def test_redundant_datasets_match_brute_force(spark, data_dir):
    sql = with_dependencies(
        "-- uses: written_sources, ordered_runs\n"
        "SELECT r.dataset, list((s.dataset, column_name)) "
        "FROM written_sources s JOIN ordered_runs r USING (plan_id) WHERE is_current GROUP BY 1"
    )
    with connect_duckdb(data_dir) as connection:
        sets = {
            dataset: set(sources) for dataset, sources in connection.sql(sql).fetchall()
        }
    assert_finds_all_matches(
        redundant_datasets(spark, data_dir).collect(), sets, Fraction(4, 5)
    )
