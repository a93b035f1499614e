"""Plan structure used by all lineage tracing: names, scanned files and reachable operations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabletrace.functions.arrays import (
    lookup_first,
    flat_map,
    build_hash_index,
    lookup_last,
    let,
    bfs_levels,
    coalesce_to_empty,
)
from tabletrace.operators.columns import with_columns_evaluated_once
from tabletrace.plans.distinct import deduplicate_plans, explode_results_per_run
from tabletrace.plans.documents import explode_per_run, parse_readable_plans

_SCAN_OUTPUTS = flat_map(
    "scans",
    "(scan, scan_no)",
    "transform(scan.output, id -> struct(id AS id, scan_no AS scan_no))",
)

# Index columns for lookups by id. Add them using `with_columns_evaluated_once`.
ATTRIBUTE_INDEX = {"attribute_index": build_hash_index("attributes")}
SCAN_INDEX = {"scan_index": build_hash_index(_SCAN_OUTPUTS)}
STEP_INDEX = {
    "step_index": build_hash_index(
        "transform(steps, step -> struct(step.id, step.childIds))"
    )
}


def operation_output_sql(op_id: str, *op_arrays: str) -> str:
    """Return SQL for the output attribute ids of an operation in one of `op_arrays`."""
    candidates = (
        f"get(filter({ops}, op -> op.id = {op_id}), 0).output" for ops in op_arrays
    )
    return f"coalesce({', '.join(candidates)}, array())"


def child_ids(op_ids: str) -> str:
    """Return SQL for the child ids of the given operations. Requires `STEP_INDEX`."""
    return flat_map(op_ids, "op_id", f"{lookup_first('step_index', 'op_id')}.childIds")


# Output attribute ids of the write's first child, looked up in steps only or in steps and scans.
STEP_WRITTEN_ATTR_IDS = operation_output_sql("get(write_children, 0)", "steps")
WRITTEN_ATTR_IDS = operation_output_sql("get(write_children, 0)", "steps", "scans")

# Operation ids grouped by distance from the write, and the reachable steps in document order.
OPERATION_LEVELS = let(
    "step_index",
    STEP_INDEX["step_index"],
    bfs_levels("write_children", child_ids, "size(steps)"),
)
REACHABLE_STEPS = let(
    "unreached",
    f"array_except(steps.id, flatten({OPERATION_LEVELS}))",
    "filter(steps, step -> NOT array_contains(unreached, step.id))",
)


def lookup_attribute_sql(attr_id: str) -> str:
    """Return SQL for an attribute's last entry (`name`, `dataType`). Requires `ATTRIBUTE_INDEX`."""
    return lookup_last("attribute_index", attr_id)


def scan_path_sql(attr_id: str) -> str:
    """Return SQL for the first path of the last scan that outputs an attribute.

    Requires `SCAN_INDEX`.
    """
    return f"get(scans[{lookup_last('scan_index', attr_id)}.scan_no].inputSources, 0)"


def zip_refs_sql(refs: str, outputs: str, body: str) -> str:
    """Return SQL evaluating `body`, with `ref` and `pos` bound, at each position in both arrays."""
    return f"transform(slice({refs}, 1, size({coalesce_to_empty(outputs)})), (ref, pos) -> {body})"


def attribute_names(runs: DataFrame) -> DataFrame:
    """Return `(plan_id, attr_id, name)`, mapping each attribute id to its column name."""
    plans = with_columns_evaluated_once(
        parse_readable_plans(runs, "attributes"), **ATTRIBUTE_INDEX
    )
    return explode_per_run(
        plans,
        f"""transform(
            array_compact(array_distinct(attributes.id)),
            id -> named_struct('attr_id', id, 'name', {lookup_attribute_sql("id")}.name))""",
    )


def source_columns(runs: DataFrame) -> DataFrame:
    """Return `(plan_id, attr_id, source_dataset)`, mapping each scanned attribute to its path."""
    return explode_per_run(
        with_columns_evaluated_once(parse_readable_plans(runs, "scans"), **SCAN_INDEX),
        f"""transform(
            array_compact(array_distinct({flat_map("scans", "scan", "scan.output")})),
            id -> named_struct('attr_id', id, 'source_dataset', {scan_path_sql("id")}))""",
    )


def output_columns(runs: DataFrame) -> DataFrame:
    """Return `(plan_id, pos, attr_id, target_dataset)` for each output of a write's child step."""
    return explode_per_run(
        parse_readable_plans(runs, "steps"),
        f"""transform({STEP_WRITTEN_ATTR_IDS}, (id, pos) ->
            named_struct('pos', pos, 'attr_id', id, 'target_dataset', output_source))""",
    )


def upstream_operations(runs: DataFrame) -> DataFrame:
    """Return `(plan_id, op_id, depth)` for each reachable operation.

    `depth` is the shortest distance from the write.
    """
    level_entries = "transform(array_compact(ids), id -> named_struct('op_id', id, 'depth', level + 1))"
    return explode_results_per_run(
        runs,
        parse_readable_plans(deduplicate_plans(runs), "steps"),
        flat_map(OPERATION_LEVELS, "(ids, level)", level_entries),
    )
