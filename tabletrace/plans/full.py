"""Full column lineage: traces each written column to every scanned column it derives from.

Attributes and expressions are the *nodes* of one graph per plan. A *derivation* lists a node's
direct inputs: projections and aggregates pair an output with a reference, a union
takes each child's output at the same position, and a function takes its arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabletrace.functions.arrays import (
    reachable_nodes,
    distinct_structs,
    flat_map,
    build_hash_index,
    let,
    lookup_all,
    coalesce_to_empty,
)
from tabletrace.functions.paths import path_to_dataset
from tabletrace.operators.columns import with_columns_evaluated_once
from tabletrace.plans.distinct import deduplicate_plans, explode_results_per_run
from tabletrace.plans.documents import LINEAGE_PARTS, parse_readable_plans
from tabletrace.plans.structure import (
    ATTRIBUTE_INDEX,
    REACHABLE_STEPS,
    SCAN_INDEX,
    WRITTEN_ATTR_IDS,
    lookup_attribute_sql,
    operation_output_sql,
    zip_refs_sql,
)


def attribute_node(attr_id: str) -> str:
    """Return SQL for an attribute's node. The prefix avoids collisions with expression ids."""
    return f"concat('a', {attr_id})"


def expression_node(expr_id: str) -> str:
    """Return SQL for the node of a function or constant."""
    return f"concat('e', {expr_id})"


def is_attribute(node: str) -> str:
    """Return SQL that checks whether a node is an attribute rather than an expression."""
    return f"startswith({node}, 'a')"


def id_from_node(node: str) -> str:
    """Return SQL that extracts the attribute or expression id from a node."""
    return f"substring({node}, 2)"


def node_from_ref(ref: str) -> str:
    """Return SQL that resolves a reference to a node, preferring its attribute id."""
    return f"coalesce({attribute_node(f'{ref}.__attrId')}, {expression_node(f'{ref}.__exprId')})"


def nodes_from_refs(refs: str) -> str:
    """Return SQL that resolves an array of references to nodes."""
    return f"transform({coalesce_to_empty(refs)}, ref -> {node_from_ref('ref')})"


def _derivation_struct_sql(node: str, kind: str, name: str, inputs: str) -> str:
    return f"named_struct('id', {node}, 'kind', {kind}, 'name', {name}, 'inputs', {inputs})"


def _all_derivations_sql() -> str:
    """Return SQL for a plan's derivations in document order, excluding pass-through columns."""
    output_node = attribute_node("step.output[pos]")
    null_name = "CAST(NULL AS STRING)"
    ref_derivation = _derivation_struct_sql(
        output_node, "step.name", null_name, f"array({node_from_ref('ref')})"
    )
    refs = "IF(step.name = 'Project', step.params.projectList, step.params.aggregateExpressions)"
    ref_derivations = f"filter({zip_refs_sql(refs, 'step.output', ref_derivation)}, pair -> NOT pair.id <=> pair.inputs[0])"

    child_output = operation_output_sql("child", "steps", "scans")
    child_outputs = (
        f"transform({coalesce_to_empty('step.childIds')}, child -> {child_output})"
    )
    union_inputs = (
        f"transform(branches, branch -> {attribute_node('get(branch, pos)')})"
    )
    union_derivation = _derivation_struct_sql(
        output_node, "step.name", null_name, union_inputs
    )
    union_derivations = let(
        "branches",
        child_outputs,
        f"transform(step.output, (_, pos) -> {union_derivation})",
    )

    step_derivations = f"""CASE
        WHEN step.name IN ('Project', 'Aggregate') THEN {ref_derivations}
        WHEN step.name = 'Union' THEN {union_derivations} END"""
    function_derivation = _derivation_struct_sql(
        expression_node("call.id"),
        "'function'",
        "call.name",
        nodes_from_refs("call.childRefs"),
    )
    function_derivations = f"transform(functions, call -> {function_derivation})"
    return f"concat({flat_map('reachable_steps', 'step', step_derivations)}, {function_derivations})"


def with_derivations(plans: DataFrame) -> DataFrame:
    """Add `reachable_steps`, `written` and `derivations` to parsed plans.

    Also adds the indexes required by `upstream_nodes_sql` and `node_sources_sql`.
    """
    indexes = (ATTRIBUTE_INDEX | SCAN_INDEX).items()
    missing_indexes = {name: sql for name, sql in indexes if name not in plans.columns}
    plans = with_columns_evaluated_once(
        plans, reachable_steps=REACHABLE_STEPS, written=WRITTEN_ATTR_IDS
    )
    plans = with_columns_evaluated_once(plans, derivations=_all_derivations_sql())
    return with_columns_evaluated_once(
        plans, derivation_index=build_hash_index("derivations"), **missing_indexes
    )


def trace_plans(df: DataFrame, *extra_parts: str) -> DataFrame:
    """Parse `plan_json`, drop unreadable plans and apply `with_derivations`."""
    return with_derivations(parse_readable_plans(df, *LINEAGE_PARTS, *extra_parts))


def node_derivations_sql(nodes: str) -> str:
    """Return SQL for the derivations that produce any of `nodes`."""
    return (
        f"flatten(transform({nodes}, node -> {lookup_all('derivation_index', 'node')}))"
    )


def inputs_of(nodes: str) -> str:
    """Return SQL for the direct inputs of `nodes`."""
    return f"flatten({node_derivations_sql(nodes)}.inputs)"


def upstream_nodes_sql(nodes: str) -> str:
    """Return SQL for `nodes` and all of their transitive inputs."""
    return reachable_nodes(nodes, inputs_of, "size(derivations)")


def node_sources_sql(nodes: str) -> str:
    """Return SQL for the `(source_column, source_dataset)` of the scanned attributes in `nodes`."""
    attribute_nodes = f"filter({nodes}, node -> {is_attribute('node')})"
    attr_ids = f"transform({attribute_nodes}, node -> {id_from_node('node')})"
    return scan_sources_sql(
        flat_map(attr_ids, "attr_id", lookup_all("scan_index", "attr_id"))
    )


def scan_sources_sql(scan_outputs: str) -> str:
    """Return SQL mapping `SCAN_INDEX` entries to sources. Pathless scans get a null dataset."""
    paths = "scans[scanned.scan_no].inputSources"
    sources = f"""transform(IF(size({paths}) > 0, {paths}, array(NULL)), path ->
        named_struct('source_column', {lookup_attribute_sql("scanned.id")}.name, 'source_dataset', path))"""
    return flat_map(scan_outputs, "scanned", sources)


def normalize_sources_sql(sources: str) -> str:
    """Return SQL that normalizes sources to distinct `(dataset, column_name)` structs.

    This makes them comparable across plans, which may differ in column name case or trailing
    slashes in paths. Sources without a name or a path are dropped.
    """
    non_null_sources = f"""filter({sources}, source ->
        source.source_column IS NOT NULL AND source.source_dataset IS NOT NULL)"""
    normalized_source = f"""named_struct(
        'dataset', {path_to_dataset("source.source_dataset")},
        'column_name', lower(source.source_column))"""
    return distinct_structs(
        f"transform({non_null_sources}, source -> {normalized_source})"
    )


# The upstream nodes of written attribute `id`, and its distinct sources (a single null if none).
_COLUMN_TRACE = upstream_nodes_sql(f"array({attribute_node('id')})")
_COLUMN_SOURCES = let(
    "found",
    node_sources_sql(_COLUMN_TRACE),
    "IF(size(found) > 0, array_distinct(found), array(NULL))",
)

WRITTEN_NODES = f"transform(written, id -> {attribute_node('id')})"

# The normalized sources across all written columns.
WRITTEN_SOURCES = normalize_sources_sql(
    node_sources_sql(upstream_nodes_sql(WRITTEN_NODES))
)

# The rows of `column_lineage_full` for one plan.
FULL_LINEAGE = flat_map(
    "written",
    "(id, pos)",
    f"""transform(
        {_COLUMN_SOURCES},
        source -> named_struct(
            'pos', pos,
            'source_column', source.source_column,
            'source_dataset', source.source_dataset,
            'target_column', {lookup_attribute_sql("id")}.name,
            'target_dataset', output_source))""",
)

# One plan's distinct lineage edges between named columns, normalized for comparison across plans.
COLUMN_LINKS = distinct_structs(f"""transform(
    filter({FULL_LINEAGE}, link -> link.source_column IS NOT NULL
        AND link.source_dataset IS NOT NULL AND link.target_column IS NOT NULL),
    link -> named_struct(
        'target_column', lower(link.target_column),
        'source_dataset', {path_to_dataset("link.source_dataset")},
        'source_column', lower(link.source_column)))""")


def column_lineage_full(runs: DataFrame) -> DataFrame:
    """Return one row per written column and source, with a null source if the column has none."""
    return explode_results_per_run(
        runs, trace_plans(deduplicate_plans(runs)), FULL_LINEAGE
    )


def column_derivation_kinds(runs: DataFrame) -> DataFrame:
    """Classify how each column is derived, as `(plan_id, pos, target_column, derivation)`."""
    target_column = f"{lookup_attribute_sql('id')}.name"
    kind = f"""CASE
        WHEN exists(passed, step -> step.kind = 'Aggregate'
            AND NOT {is_attribute("step.inputs[0]")}) THEN 'aggregated'
        WHEN size(found) = 0 THEN 'sourceless'
        WHEN exists(passed, step -> step.kind = 'function'
            AND NOT step.name <=> 'alias') THEN 'computed'
        WHEN exists(found, source -> NOT source.source_column <=> {target_column}) THEN 'renamed'
        ELSE 'copied' END"""
    kind = let(
        "passed",
        node_derivations_sql("trace"),
        let("found", node_sources_sql("trace"), kind),
    )
    return explode_results_per_run(
        runs,
        trace_plans(deduplicate_plans(runs)),
        f"""transform(written, (id, pos) -> named_struct(
            'pos', pos,
            'target_column', {target_column},
            'derivation', {let("trace", _COLUMN_TRACE, kind)}))""",
    )
