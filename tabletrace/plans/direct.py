"""Direct lineage resolver: traces each written column through renames to one source column.

Only projections are followed, and an expression resolves to its last direct attribute argument.
This yields exactly one result per column. Use `tabletrace.plans.full` to find all sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabletrace.functions.arrays import (
    lookup_first,
    flat_map,
    build_hash_index,
    iterate,
    let,
    lookup_all,
)
from tabletrace.operators.columns import with_columns_evaluated_once
from tabletrace.plans.distinct import (
    deduplicate_plans,
    join_results_to_runs,
    explode_results_per_run,
)
from tabletrace.plans.documents import (
    LINEAGE_PARTS,
    explode_per_run,
    parse_plans,
    parse_readable_plans,
)
from tabletrace.plans.structure import (
    ATTRIBUTE_INDEX,
    REACHABLE_STEPS,
    SCAN_INDEX,
    STEP_WRITTEN_ATTR_IDS,
    lookup_attribute_sql,
    zip_refs_sql,
    scan_path_sql,
)
from tabletrace.scratch import reliable_checkpoint
from tabletrace.sources.filesystem import require_path


def _direct_input_sql(function: str) -> str:
    return f"try_element_at(array_compact({function}.childRefs.__attrId), -1)"


def _projection_edges_sql() -> str:
    function = lookup_first("function_index", "ref.__exprId")
    edge = f"""named_struct(
        'op_id', project.id,
        'pos', pos,
        'source_attr_id', coalesce(ref.__attrId, {_direct_input_sql(function)}),
        'target_attr_id', project.output[pos])"""
    projections = f"filter({REACHABLE_STEPS}, step -> step.name = 'Project')"
    edges = zip_refs_sql("project.params.projectList", "project.output", edge)
    return let(
        "function_index",
        build_hash_index("functions"),
        flat_map(projections, "project", edges),
    )


def _origin_attribute_sql(attr_id: str) -> str:
    """Return SQL for the first attribute in a rename chain, or null if it is broken or cyclic."""
    renames = lookup_all("rename_index", "current", "target_attr_id")

    def state_sql(current_id: str) -> str:
        return let(
            "current",
            current_id,
            f"struct(current AS id, {renames}.source_attr_id AS earlier)",
        )

    is_origin = "size(place.earlier) = 0"
    final_state = iterate(
        "place",
        state_sql(attr_id),
        is_origin,
        state_sql("place.earlier[0]"),
        "n_renames",
    )
    return let("place", final_state, f"IF({is_origin}, place.id, NULL)")


def with_lineage(df: DataFrame) -> DataFrame:
    """Parse `plan_json` and add `lineage`, an array with one entry per written column.

    Every row is kept; an unreadable plan has a null `output_source` and no entries.
    """
    renames = "filter(edges, edge -> NOT edge.source_attr_id <=> edge.target_attr_id)"
    plans = with_columns_evaluated_once(
        parse_plans(df, *LINEAGE_PARTS),
        edges=_projection_edges_sql(),
        taken=STEP_WRITTEN_ATTR_IDS,
    )
    plans = with_columns_evaluated_once(
        plans,
        rename_index=build_hash_index(renames, "target_attr_id"),
        n_renames=f"size({renames})",
        unprojected="array_compact(array_except(taken, edges.target_attr_id))",
        **ATTRIBUTE_INDEX,
        **SCAN_INDEX,
    )
    entry = f"""named_struct(
        'pos', pos,
        'source_column', {lookup_attribute_sql("origin")}.name,
        'source_dataset', IF(array_contains(unprojected, id), NULL, {scan_path_sql("origin")}),
        'target_column', {lookup_attribute_sql("id")}.name,
        'target_dataset', output_source)"""
    lineage = f"transform(taken, (id, pos) -> {let('origin', _origin_attribute_sql('id'), entry)})"
    return with_columns_evaluated_once(
        plans, lineage=f"IF(output_source IS NULL, array(), {lineage})"
    )


def expression_inputs(runs: DataFrame) -> DataFrame:
    """Return `(plan_id, expr_id, attr_id)` with each function's last direct attribute argument."""
    inputs = f"""transform(functions, function ->
        named_struct('expr_id', function.id, 'attr_id', {_direct_input_sql("function")}))"""
    plans = parse_readable_plans(runs, "functions")
    return explode_per_run(
        plans, f"filter({inputs}, input -> input.attr_id IS NOT NULL)"
    )


def projection_edges(runs: DataFrame) -> DataFrame:
    """Return `(plan_id, op_id, pos, source_attr_id, target_attr_id)` for reachable projections."""
    plans = parse_readable_plans(deduplicate_plans(runs), "steps", "functions")
    return explode_results_per_run(runs, plans, _projection_edges_sql())


def column_lineage(runs: DataFrame) -> DataFrame:
    """Return `(plan_id, pos, source_column, source_dataset, target_column, target_dataset)`.

    A computed column has no source, and an aggregate resolves to itself. `source_dataset` is only
    set for columns that pass through a projection.
    """
    return explode_results_per_run(
        runs, with_lineage(deduplicate_plans(runs)), "lineage"
    )


def resolve_plans(runs: DataFrame, reject_path: str) -> DataFrame:
    """Compute `column_lineage` and write unreadable plan documents to `reject_path`."""
    reject_path = require_path(reject_path, "reject path")
    plans = with_lineage(deduplicate_plans(runs))
    unreadable_json = "IF(output_source IS NULL, plan_json, NULL) AS plan_json"
    resolved = join_results_to_runs(
        runs, plans, "output_source", "lineage", unreadable_json
    )
    resolved = reliable_checkpoint(
        resolved.select("plan_id", "output_source", "lineage", "plan_json")
    )
    rejects = resolved.where("output_source IS NULL").select("plan_id", "plan_json")
    rejects.write.parquet(reject_path, mode="overwrite")
    return resolved.selectExpr("plan_id", "inline(lineage)")
