"""SQL expressions for lookups, iteration and graph traversal over arrays within a single row."""

from __future__ import annotations

from collections.abc import Callable


def let(name: str, value: str, body: str) -> str:
    """Evaluate `value` once and bind it to `name` in `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def coalesce_to_empty(array: str) -> str:
    """Replace a null array with an empty array."""
    return f"coalesce({array}, array())"


def flat_map(array: str, element: str, body: str) -> str:
    """Evaluate `body` for each `element` and flatten the results, skipping null arrays."""
    return f"flatten(transform({array}, {element} -> {coalesce_to_empty(body)}))"


def build_hash_index(entries: str, field: str | None = "id") -> str:
    """Partition an array of structs into hash buckets by `field`, or by all fields if it is None.

    Spark scans arrays and maps linearly, so looking up every column of a wide plan is quadratic.
    A bucket count on the order of sqrt(size) balances build cost against lookup cost.
    """
    key = f"entry.{field}" if field else "entry"
    buckets = f"""transform(sequence(0, n_buckets - 1), bucket ->
        filter(listed, (_, place) -> homes[place] = bucket))"""
    buckets = let(
        "homes", f"transform(listed, entry -> pmod(hash({key}), n_buckets))", buckets
    )
    return let(
        "listed", entries, let("n_buckets", "int(sqrt(size(listed)) / 2) + 1", buckets)
    )


def _get_bucket(index: str, key: str) -> str:
    return f"{index}[pmod(hash({key}), size({index}))]"


def distinct_structs(entries: str) -> str:
    """Deduplicate a large struct array, avoiding the all-pairs comparison of `array_distinct`."""
    return f"flatten(transform({build_hash_index(entries, None)}, bucket -> array_distinct(bucket)))"


def except_structs(entries: str, excluded: str) -> str:
    """Return the `entries` that are not in `excluded`, without comparing all pairs."""
    filtered = f"filter({entries}, kept -> NOT array_contains({_get_bucket('excluded', 'kept')}, kept))"
    return let("excluded", build_hash_index(excluded, None), filtered)


def lookup_all(index: str, key: str, field: str = "id") -> str:
    """Return the entries whose `field` equals `key`, in their original order.

    `index` must come from `build_hash_index`.
    """
    return f"filter({_get_bucket(index, key)}, match -> match.{field} = {key})"


def lookup_first(index: str, key: str, field: str = "id") -> str:
    """Return the first match from `lookup_all`, or null."""
    return f"get({lookup_all(index, key, field)}, 0)"


def lookup_last(index: str, key: str, field: str = "id") -> str:
    """Return the last match from `lookup_all`, or null."""
    return f"try_element_at({lookup_all(index, key, field)}, -1)"


def iterate(name: str, initial: str, stop_condition: str, step: str, limit: str) -> str:
    """Set `name` to `initial`, then update it with `step` until `stop_condition` holds.

    The loop is bounded, but may run somewhat more than `limit` steps. `aggregate` cannot exit
    early, so two short loops are nested to reduce the number of no-op iterations.
    """
    iterations = f"array_repeat(0, int(sqrt({limit})) + 1)"
    inner_loop = f"aggregate({iterations}, {name}, ({name}, _) -> IF({stop_condition}, {name}, {step}))"
    return f"aggregate({iterations}, {initial}, ({name}, _) -> IF({stop_condition}, {name}, {inner_loop}))"


def bfs_levels(
    start: str, successors: Callable[[str], str], n_internal_nodes: str
) -> str:
    """Run a breadth-first search and return an array whose entry n lists the nodes at depth n.

    `successors` maps an array of nodes to their direct successors. `n_internal_nodes` must be at
    least the number of nodes that have successors.
    """
    frontier = "element_at(walked, -1)"
    step = (
        f"concat(walked, array(array_except({successors(frontier)}, flatten(walked))))"
    )
    initial = f"array(array_distinct({start}))"
    return iterate("walked", initial, f"size({frontier}) = 0", step, n_internal_nodes)


def reachable_nodes(
    start: str, successors: Callable[[str], str], n_internal_nodes: str
) -> str:
    """Return the distinct nodes reachable from `start` in zero or more steps. See `bfs_levels`."""
    return f"flatten({bfs_levels(start, successors, n_internal_nodes)})"


def reaches_cycle(
    start: str, successors: Callable[[str], str], n_internal_nodes: str
) -> str:
    """Check whether a cycle is reachable from `start`.

    A walk with more steps than there are nodes implies a cycle. See `bfs_levels` for the arguments.
    """
    frontier = iterate(
        "ends",
        start,
        "size(ends) = 0",
        f"array_distinct({successors('ends')})",
        n_internal_nodes,
    )
    return f"size({frontier}) > 0"


def node_digests(nodes: str) -> str:
    """Compute a Merkle hash for each `(id, label, inputs)` node of a graph.

    Each node is hashed once, regardless of the size of its expanded tree. A node with an empty
    label takes the digest of its only input. The digest is null if a null label, an unknown id or
    a cycle is reachable.
    """
    resolved_nodes = """transform(graph, node -> struct(
        node.label, transform(node.inputs, id -> int(array_position(ids, id)) - 1) AS places))"""
    digest = let(
        "taken",
        "transform(node.places, place -> get(known.digests, place))",
        """CASE
            WHEN exists(taken, digest -> digest IS NULL) THEN NULL
            WHEN node.label = '' THEN get(taken, 0)
            ELSE md5(concat(array_join(taken, ''), ':', node.label)) END""",
    )
    null_digests = "array_repeat(CAST(NULL AS STRING), size(linked))"
    final_state = iterate(
        "known",
        f"struct({null_digests} AS digests, -1 AS n_before)",
        "size(array_compact(known.digests)) IN (known.n_before, size(linked))",
        f"""struct(
            transform(linked, (node, own) -> coalesce(known.digests[own], {digest})) AS digests,
            size(array_compact(known.digests)) AS n_before)""",
        "size(linked)",
    )
    return let(
        "graph",
        nodes,
        let("ids", "graph.id", let("linked", resolved_nodes, f"{final_state}.digests")),
    )
