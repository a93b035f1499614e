"""Connected and strongly connected components of a graph of distinct `(source, target)` edges."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletrace.operators.columns import grouped
from tabletrace.operators.joins import (
    broadcast_if_small,
    size_in_bytes_sql,
    fits_broadcast_threshold,
    prepare_join_side,
)
from tabletrace.operators.propagation import find_min_origin
from tabletrace.scratch import reliable_checkpoint, checkpointed_with

# Hops trimmed from each end of a path per `_trim_dead_ends` iteration. Affects performance only.
_TRIM_STEPS = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, group_id, group_size)` for all nodes, ignoring edge direction.

    `group_id` is the minimum node ID in the component.

    In each iteration, every node points to its first neighbour in a new pseudo-random order and is
    labelled with the lower-ranked of the next two nodes along those pointers. Nodes with the same
    label are merged. A hub and its leaves contract in one iteration, and any graph shrinks by a
    constant factor (based on the randomised contraction of Bögeholz, Brand and Todor, 2020).
    """
    label_mappings = []
    edges = reliable_checkpoint(edges)
    for salt in count():
        adjacency = edges.selectExpr(
            "stack(2, source, target, target, source) AS (node, other)"
        )
        pointers = grouped(
            adjacency, ["node"], next=f"min({_random_order_key('other', salt)})"
        )
        pointers, metrics = checkpointed_with(
            pointers, n_bytes=size_in_bytes_sql(pointers)
        )
        next_pointers = pointers.selectExpr("node AS via", "next AS after_next")
        labels = (
            pointers.selectExpr("*", "next.id AS via")
            .join(broadcast_if_small(next_pointers, metrics["n_bytes"]), "via")
            .selectExpr("node", "least(next, after_next).id AS label")
        )
        labels = prepare_join_side(labels)
        label_mappings.append(labels)
        contracted = (
            _join_endpoint_labels(edges, labels)
            .where("source_label != target_label")
            .selectExpr(
                "least(source_label, target_label) AS source",
                "greatest(source_label, target_label) AS target",
            )
        )
        edges, metrics = checkpointed_with(contracted.distinct(), n_edges="count(1)")
        if not metrics["n_edges"]:
            break

    # A node missing from the next iteration had no remaining edges, so its label is final.
    def relabel(later_labels: DataFrame, earlier_labels: DataFrame) -> DataFrame:
        final_labels = later_labels.selectExpr("node AS label", "label AS final")
        relabelled = earlier_labels.join(final_labels, "label", "left")
        return relabelled.selectExpr("node", "coalesce(final, label) AS label")

    return _assign_group_ids(
        reliable_checkpoint(reduce(relabel, reversed(label_mappings)))
    )


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, group_id, group_size)` for strongly connected components of size 2 or more.

    Each node is labelled with its minimum upstream and downstream node in a pseudo-random order.
    If the two match, they identify its component. Nodes that differ on either label cannot share
    a component, so the edges between them are dropped before the next iteration.
    """
    components = edges.selectExpr("source AS node", "source AS label").limit(0)
    edges = edges.where("source != target")
    for salt in count():
        edges, n_edges = _trim_dead_ends(edges)
        if not n_edges:
            break
        directed_edges = edges.selectExpr(
            "*", "explode(array(true, false)) AS forward"
        ).selectExpr(
            f"{_random_order_key('IF(forward, source, target)', salt, 'forward')} AS source",
            f"{_random_order_key('IF(forward, target, source)', salt, 'forward')} AS target",
        )
        nodes = directed_edges.selectExpr(
            "explode(array(source, target)) AS node"
        ).distinct()
        min_origins = find_min_origin(directed_edges, nodes).selectExpr(
            "node.id AS node", "origin.*"
        )
        label_sql = """named_struct(
            'upstream', max(id) FILTER (WHERE forward),
            'downstream', max(id) FILTER (WHERE NOT forward))"""
        labels = prepare_join_side(grouped(min_origins, ["node"], label=label_sql))
        resolved = labels.where("label.upstream = label.downstream")
        components = components.union(resolved.selectExpr("node", "label.upstream"))
        edges = (
            _join_endpoint_labels(edges, labels)
            .where("source_label = target_label")
            .where("source_label.upstream != source_label.downstream")
            .select("source", "target")
        )
    return _assign_group_ids(components).where("group_size > 1")


def _trim_dead_ends(edges: DataFrame) -> tuple[DataFrame, int]:
    """Prune edges near the start or end of every path that contains them.

    Repeat while the edge count drops by more than half. Return the remaining edges and their count.
    """
    prev_n_edges = float("inf")
    while True:
        edges, metrics = checkpointed_with(
            edges, n_edges="count(1)", n_bytes=size_in_bytes_sql(edges)
        )
        if not 0 < metrics["n_edges"] < prev_n_edges / 2:
            return edges, metrics["n_edges"]
        prev_n_edges = metrics["n_edges"]
        remaining_edges = edges
        can_broadcast = fits_broadcast_threshold(edges, metrics["n_bytes"])
        for join_key, opposite_key in (("source", "target"), ("target", "source")):
            reachable_edges = edges
            for _ in range(_TRIM_STEPS):
                endpoints = reachable_edges.selectExpr(f"{opposite_key} AS {join_key}")
                endpoints = (
                    F.broadcast(endpoints)
                    if can_broadcast
                    else prepare_join_side(endpoints.distinct())
                )
                reachable_edges = edges.join(endpoints, join_key, "left_semi")
            remaining_edges = remaining_edges.join(endpoints, join_key, "left_semi")
        edges = remaining_edges


def _random_order_key(node_sql: str, salt: int, *extra_fields: str) -> str:
    """Build SQL for a struct that stores a node as `id` and sorts in pseudo-random order."""
    fields = [
        f"xxhash64({node_sql}, {salt}) AS draw",
        f"{node_sql} AS id",
        *extra_fields,
    ]
    return f"struct({', '.join(fields)})"


def _join_endpoint_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for endpoint in ("source", "target"):
        edges = edges.join(
            labels.selectExpr(f"node AS {endpoint}", f"label AS {endpoint}_label"),
            endpoint,
        )
    return edges


def _assign_group_ids(labels: DataFrame) -> DataFrame:
    groups = grouped(labels, ["label"], group_id="min(node)", group_size="count(1)")
    return labels.join(prepare_join_side(groups), "label").drop("label")
