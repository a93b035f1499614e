"""Find joins and aggregations that are duplicated across jobs and could be computed once.

Each operation gets an ID-independent digest of its logic and its inputs' digests. Equivalent
computations across all plans can then be found with a single aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabletrace.functions.arrays import (
    reachable_nodes,
    lookup_first,
    flat_map,
    build_hash_index,
    let,
    node_digests,
    coalesce_to_empty,
)
from tabletrace.functions.json_text import JSON_STRING_PATTERN, canonical_text
from tabletrace.history.runs import get_current_runs, paths_to_datasets
from tabletrace.operators.columns import with_columns_evaluated_once, grouped
from tabletrace.operators.joins import prepare_join_side
from tabletrace.plans.documents import LINEAGE_PARTS, parse_readable_plans
from tabletrace.plans.full import (
    id_from_node,
    is_attribute,
    node_from_ref,
    nodes_from_refs,
)
from tabletrace.plans.structure import (
    ATTRIBUTE_INDEX,
    STEP_INDEX,
    lookup_attribute_sql,
    operation_output_sql,
)
from tabletrace.plans.validation import DEFECT_CHECKS
from tabletrace.scratch import reliable_checkpoint

_EXPENSIVE_OPERATIONS = "('Join', 'Aggregate')"
_PARAMS = """from_json(
    plan_json, 'operations STRUCT<other: ARRAY<STRUCT<params: STRING>>>').operations.other.params"""
_REFERENCE_PATTERN = rf'\{{(?:"__(?:attr|expr)Id":{JSON_STRING_PATTERN},?)+\}}'


def repeated_computations(runs: DataFrame) -> DataFrame:
    """Return repeated operations as `(dataset, op_id, op_name, n_datasets, first_dataset)`.

    Only current runs with valid plans are considered. Scans are equivalent if they read the same
    datasets and columns. Other operations are equivalent if they have the same name, equivalent
    inputs, and equal parameters after replacing each attribute with its position among the input
    columns. Operations with dangling or cyclic references never match. Table aliases are ignored.
    """
    plans = parse_readable_plans(get_current_runs(runs), *LINEAGE_PARTS, "constants")
    plans = with_columns_evaluated_once(
        plans.where(f"exists(steps, step -> step.name IN {_EXPENSIVE_OPERATIONS})"),
        raw_params=_PARAMS,
        function_index=build_hash_index("functions"),
        constant_index=build_hash_index("constants"),
        **ATTRIBUTE_INDEX,
        **STEP_INDEX,
    )
    valid_plans = plans.where(f"({' OR '.join(DEFECT_CHECKS.values())}) IS NOT TRUE")
    operation_struct = (
        "struct(step.id AS op_id, step.name AS op_name, digests[place] AS digest)"
    )
    operations = reliable_checkpoint(
        with_columns_evaluated_once(
            valid_plans, digests=node_digests(_operation_nodes())
        )
        .selectExpr(
            "dataset", f"inline(transform(steps, (step, place) -> {operation_struct}))"
        )
        .where(f"op_name IN {_EXPENSIVE_OPERATIONS} AND digest IS NOT NULL")
    )
    digest_stats = grouped(
        operations,
        ["digest"],
        n_datasets="count(DISTINCT dataset)",
        first_dataset="min(dataset)",
    )
    return operations.join(
        prepare_join_side(digest_stats.where("n_datasets > 1")), "digest"
    ).drop("digest")


def _operation_nodes() -> str:
    """Build SQL for a plan's steps followed by its scans, in the format `node_digests` expects."""
    is_alias = "step.name = 'SubqueryAlias' AND size(step.childIds) = 1"
    step_node = f"""struct(
        step.id,
        IF({is_alias}, '', {_step_label()}) AS label,
        {coalesce_to_empty("step.childIds")} AS inputs)"""
    scan_label = f"""to_json(array(
        sort_array({paths_to_datasets("scan.inputSources")}),
        transform({coalesce_to_empty("scan.output")}, id -> lower({lookup_attribute_sql("id")}.name))))"""
    scan_node = f"struct(scan.id, {scan_label} AS label, array() AS inputs)"
    return f"concat(transform(steps, (step, step_no) -> {step_node}), transform(scans, scan -> {scan_node}))"


def _step_label() -> str:
    """Build SQL for a step's name and parameters, with each reference replaced by its digest.

    The label is null if any reference has no digest.
    """
    parsed_ref = let(
        "ref",
        "from_json(text, '__attrId STRING, __exprId STRING')",
        node_from_ref("ref"),
    )
    roots = f"transform(regexp_extract_all(params, r'{_REFERENCE_PATTERN}', 0), text -> {parsed_ref})"
    reachable = reachable_nodes(
        "roots",
        lambda nodes: flat_map(nodes, "node", _expression_arguments("node")),
        "size(functions)",
    )
    nodes = f"""transform(reached, node ->
        struct(node AS id, {_expression_label("node")} AS label, {_expression_arguments("node")} AS inputs))"""
    root_digests = (
        "transform(roots, root -> meanings[int(array_position(reached, root)) - 1])"
    )
    params_template = f"regexp_replace(params, r'{_REFERENCE_PATTERN}', '@')"
    label = f"""IF(exists(resolved, digest -> digest IS NULL), NULL,
        to_json(concat(array(step.name, {params_template}), resolved)))"""
    params = canonical_text("try_parse_json(coalesce(raw_params[step_no], 'null'))")
    bindings = {
        "params": params,
        "offered": flat_map(
            coalesce_to_empty("step.childIds"),
            "child",
            operation_output_sql("child", "steps", "scans"),
        ),
        "roots": roots,
        "reached": reachable,
        "meanings": node_digests(nodes),
        "resolved": root_digests,
    }
    for name, value in reversed(bindings.items()):
        label = let(name, value, label)
    return label


def _expression_arguments(node: str) -> str:
    function = lookup_first("function_index", id_from_node(node))
    return (
        f"IF({is_attribute(node)}, array(), {nodes_from_refs(f'{function}.childRefs')})"
    )


def _expression_label(node: str) -> str:
    function = lookup_first("function_index", id_from_node(node))
    constant = lookup_first("constant_index", id_from_node(node))
    input_position = f"array_position(offered, {id_from_node(node)})"
    return f"""CASE
        WHEN {is_attribute(node)} THEN IF({input_position} > 0, string({input_position}), NULL)
        WHEN {function} IS NOT NULL THEN to_json(array('function', {function}.name))
        WHEN {constant} IS NOT NULL THEN to_json(array('constant', {constant}.value)) END"""
