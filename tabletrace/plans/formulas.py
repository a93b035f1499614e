"""Render columns and conditions as formulas, such as `sum(add(salary,'1'))`.

A formula is built from an array of tokens (`pieces` in the SQL). Each token is either a node that
has yet to be expanded or literal text, which has the prefix `t`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabletrace.functions.arrays import (
    lookup_first,
    flat_map,
    build_hash_index,
    iterate,
    let,
    node_digests,
    reaches_cycle,
)
from tabletrace.operators.columns import with_columns_evaluated_once
from tabletrace.plans.full import (
    attribute_node,
    expression_node,
    id_from_node,
    is_attribute,
)
from tabletrace.plans.structure import lookup_attribute_sql


def with_formula_definitions(plans: DataFrame) -> DataFrame:
    """Add `spellings`, the index of node definitions required by `formula_sql`.

    The plans must have been traced with their constants. A node's first definition takes
    precedence: its first non-union derivation, falling back to its name.
    """
    arguments = "flatten(transform(made.inputs, (input, i) -> array(IF(i = 0, 't', 't,'), input)))"
    tokens = f"""IF(
        made.kind != 'function' OR (made.name = 'alias' AND size(made.inputs) = 1),
        made.inputs,
        concat(array(concat('t', made.name), 't('), {arguments}, array('t)')))"""
    definitions = f"""concat(
        transform(filter(derivations, made -> made.kind != 'Union'), made ->
            struct(made.id, {tokens} AS pieces)),
        transform(reverse(attributes), column ->
            struct({attribute_node("column.id")} AS id, array(concat('t', column.name)) AS pieces)),
        transform(constants, constant -> struct(
            {expression_node("constant.id")} AS id,
            array(concat('t', chr(39), constant.value, chr(39))) AS pieces)))"""
    return with_columns_evaluated_once(plans, spellings=build_hash_index(definitions))


def with_subexpression_aliases(plans: DataFrame) -> DataFrame:
    """Alias common subexpressions (computed nodes used more than once) instead of inlining them.

    This bounds a formula's length by the size of its plan. Each such node is rendered as
    `<name>#<digest>` and listed in the added column `shared` with its `name`, its alias
    (`abbreviation`) and its tokens (`pieces`).
    """
    sorted_inputs = (
        "sort_array(flatten(filter(derivations, made -> made.kind != 'Union').inputs))"
    )
    reused_nodes = let(
        "uses",
        sorted_inputs,
        "filter(uses, (node, place) -> node = get(uses, place + 1))",
    )
    computed_nodes = "filter(derivations, made -> made.kind != 'Union').id"
    plans = with_columns_evaluated_once(
        plans,
        reused=f"array_intersect({reused_nodes}, {computed_nodes})",
        spelled="array_union(flatten(spellings).id, flatten(derivations.inputs))",
    )
    node_struct = """struct(
        node AS id,
        array_join(filter(pieces, piece -> startswith(piece, 't')), '') AS label,
        filter(pieces, piece -> NOT startswith(piece, 't')) AS inputs)"""
    tokens = f"{lookup_first('spellings', 'node')}.pieces"
    non_null_tokens = (
        f"transform(coalesce({tokens}, array(NULL)), piece -> coalesce(piece, 't?'))"
    )
    digests = node_digests(
        f"transform(spelled, node -> {let('pieces', non_null_tokens, node_struct)})"
    )
    plans = with_columns_evaluated_once(
        plans, digests=f"IF(size(reused) > 0, {digests}, NULL)"
    )

    function = lookup_first("derivation_index", "node")
    name = f"IF({is_attribute('node')}, {lookup_attribute_sql(id_from_node('node'))}.name, {function}.name)"
    digest = (
        "coalesce(left(digests[int(array_position(spelled, node)) - 1], 12), 'loop')"
    )
    entry = f"""struct(
        node AS id, name AS name, name || '#' || {digest} AS abbreviation, {tokens} AS pieces)"""
    entry = let("name", f"coalesce({name}, '?')", entry)
    plans = with_columns_evaluated_once(
        plans, shared=f"transform(reused, node -> {entry})"
    )
    aliases = "transform(shared, node -> struct(node.id, array('t' || node.abbreviation) AS pieces))"
    return with_columns_evaluated_once(
        plans.withColumnRenamed("spellings", "in_full"),
        spellings=build_hash_index(f"concat({aliases}, flatten(in_full))"),
    )


def formula_sql(node: str) -> str:
    """Return SQL for a node's formula, or null if it is cyclic. Unknown nodes render as `?`."""
    return formula_from_pieces_sql(f"array({node})")


def formula_from_pieces_sql(initial_tokens: str) -> str:
    """Return SQL that expands an array of tokens into a formula."""
    definition = f"{lookup_first('spellings', 'piece')}.pieces"
    max_depth = "size(derivations) + 2"
    has_cycle = reaches_cycle(
        initial_tokens, lambda tokens: flat_map(tokens, "piece", definition), max_depth
    )
    expansion = (
        f"IF(startswith(piece, 't'), array(piece), coalesce({definition}, array('t?')))"
    )
    is_expanded = "forall(pieces, piece -> startswith(piece, 't'))"
    literals = iterate(
        "pieces",
        initial_tokens,
        is_expanded,
        flat_map("pieces", "piece", expansion),
        max_depth,
    )
    return f"IF({has_cycle}, NULL, array_join(transform({literals}, text -> substring(text, 2)), ''))"
