"""Aggregate descendants in a parent-pointer table without building the transitive closure."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame

from tabletrace.operators.columns import grouped
from tabletrace.operators.joins import (
    broadcast_if_small,
    size_in_bytes_sql,
    prepare_join_side,
)
from tabletrace.operators.ordered import running_max, build_ordered_groups
from tabletrace.scratch import checkpointed_with


def aggregate_descendants(nodes: DataFrame) -> DataFrame:
    """Return `(node, n_children, n_beneath, depth, total)` for every node with descendants.

    `nodes` is `(node, parent, amount)` with unique nodes. A null or unknown parent marks a root.
    Cycles are allowed, but a node is never its own descendant. `depth` is the distance to the
    farthest descendant and `total` is the sum of the descendants' amounts.
    """
    state = nodes.selectExpr(
        "node",
        "nullif(parent, node) AS parent",
        "bigint(amount) AS amount",
        "nullif(parent, node) AS ancestor",
        "node AS least_above",
        "0L AS steps_to_least",
        "0L AS n_children",
        "0L AS n_beneath",
        "0L AS depth",
        "bigint(NULL) AS total",
        "true AS received",
    )
    state, metrics = checkpointed_with(
        state, receivers="count(1)", n_bytes=size_in_bytes_sql(state)
    )
    results = []
    for iteration in count():
        prev_n_receivers = metrics["receivers"]
        state, metrics = checkpointed_with(
            _pointer_doubling_step(state, 2**iteration, metrics["n_bytes"]),
            climbers="count(ancestor)",
            receivers="count_if(received)",
            unsettled="count_if(received AND found_lesser)",
            n_bytes=size_in_bytes_sql(state, "received"),
        )
        if not metrics["climbers"]:
            results.append(state)
            break
        # Once the receiver count stops decreasing, the receivers are exactly the nodes in cycles.
        if metrics["receivers"] == prev_n_receivers and not metrics["unsettled"]:
            results += [state.where("NOT received"), _aggregate_cycles(state)]
            break
        results.append(state.where("ancestor IS NULL AND NOT received"))
        state = state.where("ancestor IS NOT NULL OR received")
    totals = (
        df.select("node", "n_children", "n_beneath", "depth", "total") for df in results
    )
    return reduce(DataFrame.union, totals).where("n_beneath > 0")


def _pointer_doubling_step(
    state: DataFrame, stride: int, receiver_bytes: int
) -> DataFrame:
    """Run one iteration of pointer doubling.

    On entry, each node holds the totals for descendants fewer than `stride` hops away, and its
    `ancestor` is exactly `stride` hops up. Sending the totals to that ancestor doubles the stride.
    `least_above` and `steps_to_least` track the minimum ancestor ID and its distance. In a cycle,
    they identify the cycle and the node's position in it.
    """
    ancestors = state.where("received").selectExpr(
        "node AS ancestor", "struct(ancestor, least_above, steps_to_least) AS above"
    )
    has_smaller_ancestor = "coalesce(above.least_above < least_above, false)"
    updated_nodes = state.join(
        broadcast_if_small(ancestors, receiver_bytes), "ancestor", "left"
    ).selectExpr(
        "node",
        "parent",
        "amount",
        "n_children",
        "n_beneath",
        "depth",
        "total",
        "above.ancestor",
        "least(least_above, above.least_above) AS least_above",
        f"IF({has_smaller_ancestor}, above.steps_to_least + {stride}, steps_to_least) AS steps_to_least",
        f"{has_smaller_ancestor} AS found_lesser",
    )
    contributions = state.where("ancestor IS NOT NULL").selectExpr(
        "ancestor AS node",
        f"{int(stride == 1)}L AS n_children",
        "n_beneath + 1 AS n_beneath",
        f"depth + {stride} AS depth",
        "coalesce(try_add(total, amount), total, amount) AS total",
        "true AS received",
    )
    passthrough_columns = (
        "parent",
        "amount",
        "ancestor",
        "least_above",
        "steps_to_least",
        "found_lesser",
    )
    # Sums keep growing in a cycle and may overflow, but `_aggregate_cycles` ignores those values.
    merged = grouped(
        updated_nodes.unionByName(contributions, allowMissingColumns=True),
        ["node"],
        **{name: f"max({name})" for name in (*passthrough_columns, "depth")},
        n_children="sum(n_children)",
        n_beneath="try_sum(n_beneath)",
        total="try_sum(total)",
        received="count(received) > 0",
    )
    # Drop contributions to unknown parents, which have no matching node row.
    return merged.where("least_above IS NOT NULL")


def _aggregate_cycles(subtrees: DataFrame) -> DataFrame:
    """Aggregate each cycle node's descendants: the rest of the cycle and all attached trees."""
    cycle_nodes = subtrees.where("received").selectExpr(
        "node",
        "struct(least_above AS loop, steps_to_least AS place, n_children, amount) AS member",
        "1L AS size",
        "0L AS height",
        "amount AS total",
    )
    branches = subtrees.where("NOT received AND ancestor IS NOT NULL").selectExpr(
        "parent AS node",
        "n_beneath + 1 AS size",
        "depth + 1 AS height",
        "coalesce(total + amount, total, amount) AS total",
    )
    trees = grouped(
        cycle_nodes.unionByName(branches, allowMissingColumns=True),
        ["node"],
        member="max(member)",
        size="sum(size)",
        height="max(height)",
        total="sum(total)",
        n_totals="count(total)",
    )
    trees = trees.where("member IS NOT NULL").selectExpr(
        "node",
        "member.*",
        "size",
        "total",
        "n_totals",
        "height + member.place AS reach",
    )
    ordered_cycles = build_ordered_groups(trees, ["loop"], ["place"])
    cycle_totals = grouped(
        ordered_cycles.rows,
        ["loop"],
        loop_length="count(1)",
        loop_size="sum(size)",
        loop_total="sum(total)",
        loop_n_totals="sum(n_totals)",
        loop_reach="max(reach)",
    )
    # `reach` is measured to the cycle's minimum node. Paths from trees attached closer to it than
    # the current node must wrap around the cycle.
    trees_with_reach = ordered_cycles.with_earlier(
        reach_ahead=running_max("reach")
    ).rows
    return trees_with_reach.join(prepare_join_side(cycle_totals), "loop").selectExpr(
        "node",
        "n_children",
        "loop_size - 1 AS n_beneath",
        "greatest(loop_reach, reach_ahead + loop_length) - place AS depth",
        "IF(loop_n_totals > int(amount IS NOT NULL), loop_total - nvl(amount, 0), NULL) AS total",
    )
