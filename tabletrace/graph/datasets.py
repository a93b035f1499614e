"""Dataset dependency graph, with an edge from each input of a run to its output dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabletrace.history.runs import INPUT_DATASETS, get_current_inputs
from tabletrace.operators.columns import grouped
from tabletrace.operators.components import (
    connected_components,
    strongly_connected_components,
)
from tabletrace.operators.joins import prepare_join_side
from tabletrace.operators.propagation import (
    find_all_origins,
    longest_path_lengths,
    solve_linear,
)
from tabletrace.plans.documents import parse_readable_plans
from tabletrace.scratch import reliable_checkpoint


def downstream_impact(runs: DataFrame) -> DataFrame:
    """Find all datasets downstream of each dataset, based on current runs.

    Returns `(source_dataset, affected_dataset, hops)`.
    """
    edges = _build_dataset_edges(get_current_inputs(runs)).where("source != target")
    reachable = find_all_origins(edges, edges.selectExpr("source AS node").distinct())
    return reachable.where("hops > 0").selectExpr(
        "origin AS source_dataset", "node AS affected_dataset", "hops"
    )


def dependency_cycles(runs: DataFrame) -> DataFrame:
    """Find datasets in a dependency cycle across all runs, including self-loops.

    Returns `(dataset, cycle_id, cycle_size)`.
    """
    edges = _build_dataset_edges(_get_run_inputs(runs))
    self_loops = edges.where("source = target").selectExpr("target", "target", "1L")
    cycles = (
        strongly_connected_components(edges)
        .union(self_loops)
        .withColumnRenamed("node", "dataset")
    )
    return grouped(
        cycles, ["dataset"], cycle_id="min(group_id)", cycle_size="max(group_size)"
    )


def rebuild_order(runs: DataFrame) -> DataFrame:
    """Return `(dataset, group_id, wave)`, where `wave` is the dataset's topological level.

    Rebuilding in wave order builds each dataset after its inputs. Datasets in the same strongly
    connected component form one group and share a wave.
    """
    edges = _build_dataset_edges(get_current_inputs(runs))
    components = prepare_join_side(strongly_connected_components(edges))

    def with_group_id(df: DataFrame, dataset_col: str, output_col: str) -> DataFrame:
        groups = components.selectExpr(f"node AS {dataset_col}", "group_id AS circle")
        return df.join(groups, dataset_col, "left").selectExpr(
            "* EXCEPT (circle)", f"coalesce(circle, {dataset_col}) AS {output_col}"
        )

    group_edges = (
        with_group_id(
            with_group_id(edges, "source", "source_group"), "target", "target_group"
        )
        .where("source_group != target_group")
        .selectExpr("source_group AS source", "target_group AS target")
        .distinct()
    )
    levels = longest_path_lengths(group_edges).withColumnRenamed("node", "group_id")
    return (
        with_group_id(_get_distinct_datasets(edges), "dataset", "group_id")
        .join(levels, "group_id", "left")
        .selectExpr("dataset", "group_id", "coalesce(hops, 0) AS wave")
    )


def lineage_components(runs: DataFrame) -> DataFrame:
    """Return the graph's connected components as `(dataset, component_id, component_size)`."""
    edges = _build_dataset_edges(_get_run_inputs(runs)).selectExpr(
        "coalesce(source, target) AS source", "target"
    )
    return connected_components(edges).toDF("dataset", "component_id", "component_size")


def dataset_importance(
    runs: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Return `(dataset, n_dependents, score)` using unnormalized PageRank on the reversed graph.

    Each dataset has a base score of `1 - damping` and distributes `damping` times its score equally
    among its inputs. A dataset scores high if it has many dependents with few other inputs.
    """
    if not 0 <= damping < 1:
        raise ValueError("The damping factor must be at least 0 and below 1.")
    edges = _build_dataset_edges(_get_run_inputs(runs))
    dependencies = edges.where("source != target")
    in_degrees = prepare_join_side(
        grouped(dependencies, ["target"], n_suppliers="count(1)")
    )
    weights = dependencies.join(in_degrees, "target").selectExpr(
        "target AS source", "source AS target", f"{damping!r}D / n_suppliers AS weight"
    )
    base_scores = _get_distinct_datasets(edges).selectExpr(
        "dataset AS node", f"1 - {damping!r} AS base"
    )
    scores = solve_linear(base_scores, weights, tolerance).selectExpr(
        "node AS dataset", "value AS score"
    )
    dependents = dependencies.selectExpr("source AS dataset", "target AS dependent")
    return grouped(
        scores.unionByName(dependents, allowMissingColumns=True),
        ["dataset"],
        n_dependents="count(dependent)",
        score="max(score)",
    )


def _get_run_inputs(runs: DataFrame) -> DataFrame:
    return parse_readable_plans(runs, "scans").selectExpr(
        "dataset", f"{INPUT_DATASETS} AS inputs"
    )


def _build_dataset_edges(writes: DataFrame) -> DataFrame:
    """Return distinct `(source, target)` edges. The source is null for a write with no inputs."""
    edges = writes.selectExpr("explode_outer(inputs) AS source", "dataset AS target")
    return reliable_checkpoint(edges.distinct())


def _get_distinct_datasets(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "explode(array_compact(array(source, target))) AS dataset"
    ).distinct()
