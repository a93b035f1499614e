"""Cross-job column lineage. A column is identified by its dataset and lowercase name."""

from __future__ import annotations

from collections.abc import Iterable
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletrace.history.runs import get_current_runs
from tabletrace.operators.columns import with_columns_evaluated_once, grouped
from tabletrace.operators.propagation import find_all_origins
from tabletrace.operators.similarity import find_similar_sets
from tabletrace.plans.distinct import deduplicate_plans
from tabletrace.plans.full import COLUMN_LINKS, WRITTEN_SOURCES, trace_plans
from tabletrace.scratch import reliable_checkpoint


def end_to_end_lineage(runs: DataFrame) -> DataFrame:
    """Trace each column back to its root source columns, based on current runs."""
    edges = _build_column_edges(_links(get_current_runs(runs)))
    endpoints = edges.selectExpr("posexplode(array(source, target)) AS (is_fed, node)")
    origins = grouped(endpoints, ["node"], is_fed="max(is_fed)").where("is_fed = 0")
    reachable = find_all_origins(edges, origins).where("hops > 0")
    return reachable.selectExpr(
        "node.*",
        "origin.dataset AS origin_dataset",
        "origin.column_name AS origin_column",
        "hops",
    )


def trace_sensitive_columns(runs: DataFrame, column_names: Iterable[str]) -> DataFrame:
    """Find all columns that may ever have received data from an external column in `column_names`.

    An external column belongs to a dataset that no run writes. `tag` is its name, and `n_starts`
    counts the external columns with that name that are upstream of the row's column.
    """
    links = _links(deduplicate_plans(runs))
    sensitive_columns = links.selectExpr(
        "source_dataset AS dataset", "source_column AS column_name"
    ).where(F.col("column_name").isin([name.lower() for name in column_names]))
    origins = sensitive_columns.distinct().join(
        links.select("dataset").distinct(), "dataset", "left_anti"
    )
    reachable = find_all_origins(
        _build_column_edges(links),
        origins.selectExpr("struct(dataset, column_name) AS node"),
    )
    return grouped(
        reachable.where("hops > 0").selectExpr(
            "node.*", "origin.column_name AS tag", "hops"
        ),
        ["dataset", "column_name", "tag"],
        hops="min(hops)",
        n_starts="count(1)",
    )


def redundant_datasets(
    runs: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Find datasets built from nearly the same source columns.

    Returns `(dataset, similar_dataset, similarity)`.
    """
    sources = with_columns_evaluated_once(
        trace_plans(get_current_runs(runs)), sources=WRITTEN_SOURCES
    )
    token_sets = sources.where("size(sources) > 0").selectExpr(
        "dataset AS id", "transform(sources, source -> to_json(source)) AS tokens"
    )
    return find_similar_sets(token_sets, threshold).toDF(
        "dataset", "similar_dataset", "similarity"
    )


def _links(plans: DataFrame) -> DataFrame:
    """Return each dataset's distinct column links. A write with no links yields a row of nulls."""
    links = trace_plans(plans).selectExpr("dataset", f"inline_outer({COLUMN_LINKS})")
    return reliable_checkpoint(links.distinct())


def _build_column_edges(links: DataFrame) -> DataFrame:
    return links.where("target_column IS NOT NULL").selectExpr(
        "struct(source_dataset AS dataset, source_column AS column_name) AS source",
        "struct(dataset, target_column AS column_name) AS target",
    )
