"""Propagate values through a directed graph in far fewer iterations than the graph's depth.

Every node stores *links* to the upstream nodes it reads values from. In each iteration it reads
their values and replaces its links with theirs (pointer doubling), so a chain of n nodes takes
log n iterations. A node with many links (a hub) is never bypassed this way, because each downstream
node would inherit all of them. Values propagate through a hub at one link per iteration.

Edges are `(source, target)` and seeds are `(node)`; both must be distinct and non-null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tabletrace.operators.columns import alias_expressions, grouped
from tabletrace.operators.joins import (
    broadcast_if_small,
    size_in_bytes_sql,
    fits_broadcast_threshold,
)
from tabletrace.scratch import reliable_checkpoint, checkpointed_with

# Nodes with more links than this are treated as hubs. Affects performance only, never results.
MAX_INHERITED_LINKS = 16


def find_all_origins(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return `(node, origin, hops)` for each seed that reaches a node, using the shortest path."""

    def reduce_min_hops(df: DataFrame) -> DataFrame:
        is_improved = "NOT min(hops) <=> min(hops) FILTER (WHERE NOT is_new)"
        return grouped(
            df, ["node", "origin", "is_link"], hops="min(hops)", is_new=is_improved
        )

    return _propagate(edges, seeds, reduce_min_hops)


def find_nearest_origin(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return `(node, origin, hops)` for the nearest upstream seed, breaking ties by minimum ID."""
    return _propagate(edges, seeds, _make_label_reducer("hops, origin"))


def find_min_origin(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return `(node, origin)` for the minimum seed that reaches each node."""
    return _propagate(
        edges, seeds, _make_label_reducer("hops, origin"), edge_length=0
    ).drop("hops")


def longest_path_lengths(edges: DataFrame) -> DataFrame:
    """Return `(node, hops)` for the longest path ending at each node. The graph must be acyclic."""
    seeds = edges.selectExpr("source AS node").distinct()
    farthest_origins = _propagate(
        edges, seeds, _make_label_reducer("hops, origin"), edge_length=-1
    )
    return farthest_origins.selectExpr("node", "-hops AS hops")


def solve_linear(bases: DataFrame, weights: DataFrame, tolerance: float) -> DataFrame:
    """Return `(node, value)` solving value(target) = base(target) + sum(weight * value(source)).

    `bases` is `(node, base)` with a positive base for every node. `weights` is `(source, target,
    weight)`, and each source's outgoing weights must sum to less than 1. Values converge from
    below, and iteration stops once no relative increase exceeds `tolerance`.
    """
    values = bases.selectExpr("node", "double(base) AS base", "double(base) AS value")
    links = weights.selectExpr(
        "target AS node", "source AS origin", "double(weight) AS weight"
    )
    state = values.unionByName(links, allowMissingColumns=True).selectExpr(
        "*", "0D AS previous"
    )
    while True:
        state, metrics = checkpointed_with(
            state,
            links="count(origin)",
            rising=f"count_if(value - previous > {tolerance!r} * value)",
            n_bytes=size_in_bytes_sql(state),
        )
        if not (metrics["links"] and metrics["rising"]):
            return state.where("origin IS NULL").select("node", "value")
        state = _substitute_equations(state, metrics["n_bytes"])


def _substitute_equations(state: DataFrame, n_bytes: int) -> DataFrame:
    """Run one `solve_linear` iteration, substituting each node's equation into its dependents.

    A hub's equation is not substituted. It contributes only its current value, and its dependents
    keep their links to it.
    """
    # A node's value row has a null origin, so it ranks first and its first link ranks second.
    source_terms = _top_rows_per_node(state, MAX_INHERITED_LINKS + 1).where(
        "NOT is_hub OR place <= 2"
    )
    source_terms = source_terms.selectExpr(
        "node AS via",
        "IF(is_hub AND place = 2, node, origin) AS origin",
        "IF(is_hub AND place = 2, 1, weight) AS weight",
        "IF(is_hub, 0, 1) * base AS base",
        "value",
    )
    if not fits_broadcast_threshold(state, n_bytes):
        # Joining directly after the window would stop AQE from splitting skewed partitions caused
        # by nodes with many dependents.
        source_terms = reliable_checkpoint(source_terms)
    links = state.where("origin IS NOT NULL").selectExpr(
        "node", "origin AS via", "weight AS share"
    )
    weighted_exprs = alias_expressions(
        {name: f"share * {name}" for name in ("weight", "base", "value")}
    )
    joined_terms = broadcast_if_small(links, n_bytes).join(source_terms, "via")
    node_values = state.where("origin IS NULL")
    terms = joined_terms.selectExpr("node", "origin", *weighted_exprs).unionByName(
        node_values.selectExpr("node", "base", "base AS value", "value AS previous"),
        allowMissingColumns=True,
    )
    sum_exprs = {
        name: f"sum({name})" for name in ("weight", "base", "value", "previous")
    }
    return grouped(terms, ["node", "origin"], **sum_exprs)


def _propagate(
    edges: DataFrame,
    seeds: DataFrame,
    reducer: Callable[[DataFrame], DataFrame],
    edge_length: int = 1,
) -> DataFrame:
    """Propagate labels from the seeds until convergence.

    Labels and links share one table. A label means the seed `origin` reaches `node` in `hops`; a
    link means any path to `origin` extends to `node` in `hops` more. A label propagates over a link
    only if either is new. Once a node has no incident links, its labels are final: they stay in
    their existing checkpoint and are not shuffled or written again.
    """
    labels = seeds.selectExpr("node", "node AS origin", "false AS is_link", "0 AS hops")
    links = edges.where("source != target").selectExpr(
        "target AS node",
        "source AS origin",
        "true AS is_link",
        f"{edge_length} AS hops",
    )
    state = labels.union(links).selectExpr("*", "true AS is_new")
    final_labels = []
    while True:
        state, metrics = checkpointed_with(
            state,
            links="count_if(is_link)",
            improved="count_if(is_new AND NOT is_link)",
            link_bytes=size_in_bytes_sql(state, "is_link"),
        )
        labels = state.where("NOT is_link")
        links = state.where("is_link")
        if not (metrics["links"] and metrics["improved"]):
            for batch in final_labels:
                labels = labels.unionByName(batch)
            return labels.select("node", "origin", "hops")

        endpoints = links.selectExpr("explode(array(node, origin)) AS node")
        endpoints = broadcast_if_small(endpoints, metrics["link_bytes"])
        final_labels.append(labels.join(endpoints, "node", "left_anti"))
        labels = labels.join(endpoints, "node", "left_semi")
        # A hub emits one zero-length self-link, which leaves its dependents' links unchanged.
        upstream_links = _top_rows_per_node(links, MAX_INHERITED_LINKS).where(
            "NOT is_hub OR place = 1"
        )
        upstream_links = upstream_links.selectExpr(
            "node",
            "IF(is_hub, node, origin)",
            "is_link",
            "IF(is_hub, 0, hops)",
            "NOT is_hub",
        )
        messages = labels.union(upstream_links).toDF(
            "via", "origin", "is_link", "further", "is_new"
        )
        dependents = links.selectExpr(
            "node", "origin AS via", "hops", "is_new AS is_new_link"
        )
        updates = (
            broadcast_if_small(dependents, metrics["link_bytes"])
            .join(messages, "via")
            .where("node != origin AND (is_link OR is_new OR is_new_link)")
            .selectExpr(
                "node", "origin", "is_link", "hops + further", "is_new OR NOT is_link"
            )
            .toDF(*state.columns)
        )
        state = reducer(
            updates.union(
                labels.selectExpr("node", "origin", "is_link", "hops", "false")
            )
        )


def _make_label_reducer(order: str) -> Callable[[DataFrame], DataFrame]:
    """Build a reducer keeping each node's first label by `order` and its shortest link per origin."""

    def reduce_labels(df: DataFrame) -> DataFrame:
        keyed = df.selectExpr("*", "IF(is_link, origin, NULL) AS slot")
        best = grouped(
            keyed, ["node", "slot", "is_link"], best=f"min(struct({order}, is_new))"
        )
        return best.selectExpr(
            "node", "best.origin", "is_link", "best.hops", "best.is_new"
        )

    return reduce_labels


def _top_rows_per_node(df: DataFrame, limit: int) -> DataFrame:
    """Rank each node's rows as `place` and set `is_hub` for nodes with more than `limit` rows.

    At most `limit + 1` rows are returned per node. Spark also applies this limit before the
    shuffle, so no task receives all of a hub's rows.
    """
    return (
        df.selectExpr(
            "*", "row_number() OVER (PARTITION BY node ORDER BY origin) AS place"
        )
        .where(f"place <= {limit + 1}")
        .selectExpr("*", f"max(place) OVER (PARTITION BY node) > {limit} AS is_hub")
    )
