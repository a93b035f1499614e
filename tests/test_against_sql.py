"""Compare each query with its DuckDB SQL equivalent on the sample and edge-case tables."""

from __future__ import annotations

import pytest

from tabletrace.catalogue import QUERIES
from tabletrace.plain_sql import load_duckdb_sql
from tests.support import assert_matches_sql

# Tested separately: these queries are approximate, have multiple valid results or need recursion.
QUERIES_WITHOUT_SQL = {
    "approx_dataset_readers",
    "approx_hot_source_columns",
    "approx_pages_per_domain",
    "approx_run_duration_quantiles",
    "plan_change_explanation",
    "plan_shape_clusters",
    "redundant_datasets",
    "repeated_computations",
    "run_duration_model",
    "run_failure_model",
}
QUERIES_WITH_SQL = [name for name in QUERIES if name not in QUERIES_WITHOUT_SQL]


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql(spark, request, name, tables):
    tables_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        QUERIES[name](spark, tables_dir), load_duckdb_sql(name), tables_dir
    )
