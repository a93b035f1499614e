"""Checks for structural defects that make a plan's lineage incomplete or unreliable."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabletrace.functions.arrays import flat_map, coalesce_to_empty, reaches_cycle
from tabletrace.operators.columns import with_columns_evaluated_once
from tabletrace.plans.distinct import deduplicate_plans, join_results_to_runs
from tabletrace.plans.documents import parse_plans
from tabletrace.plans.structure import (
    OPERATION_LEVELS,
    STEP_INDEX,
    WRITTEN_ATTR_IDS,
    child_ids,
)
from tabletrace.sources.filesystem import require_path


def _has_unknown_ids_sql(ids: str, known_ids: str) -> str:
    return f"size(array_except({ids}, {known_ids})) > 0"


def _length_mismatch_sql(step_name: str, param_name: str) -> str:
    refs = coalesce_to_empty(f"step.params.{param_name}")
    outputs = coalesce_to_empty("step.output")
    return f"exists(steps, step -> step.name = '{step_name}' AND size({refs}) != size({outputs}))"


_OPERATION_IDS = "concat(scans.id, steps.id)"
_CHILD_IDS = f"concat(write_children, {flat_map('steps', 'step', 'step.childIds')})"
_OUTPUT_IDS = flat_map("concat(scans.output, steps.output)", "ids", "ids")
_ATTRIBUTE_IDS = "array_compact(attributes.id)"

# Checks for readable plans: defect name -> SQL predicate that detects it.
DEFECT_CHECKS = {
    "no_written_columns": f"size({WRITTEN_ATTR_IDS}) = 0",
    "unknown_child": _has_unknown_ids_sql(_CHILD_IDS, _OPERATION_IDS),
    "unreachable_operation": _has_unknown_ids_sql(
        _OPERATION_IDS, f"flatten({OPERATION_LEVELS})"
    ),
    "operation_loop": reaches_cycle("steps.id", child_ids, "size(steps)"),
    "unknown_attribute": _has_unknown_ids_sql(_OUTPUT_IDS, _ATTRIBUTE_IDS),
    "repeated_attribute": f"size(array_distinct({_ATTRIBUTE_IDS})) < size({_ATTRIBUTE_IDS})",
    "scan_without_path": f"exists(scans, scan -> size({coalesce_to_empty('scan.inputSources')}) = 0)",
    "unequal_lists": (
        f"{_length_mismatch_sql('Project', 'projectList')} "
        f"OR {_length_mismatch_sql('Aggregate', 'aggregateExpressions')}"
    ),
}


def find_invalid_plans(runs: DataFrame) -> DataFrame:
    """Return `(plan_id, defects, plan_json)` for runs that are unreadable or fail `DEFECT_CHECKS`."""
    defect_exprs = ", ".join(
        f"IF({predicate}, '{name}', NULL)" for name, predicate in DEFECT_CHECKS.items()
    )
    plans = parse_plans(deduplicate_plans(runs), "scans", "steps", "attributes")
    checked_plans = with_columns_evaluated_once(
        with_columns_evaluated_once(plans, **STEP_INDEX),
        defects=f"IF(output_source IS NULL, array('unreadable'), array_compact(array({defect_exprs})))",
    )
    invalid_plans = join_results_to_runs(
        runs, checked_plans.where("size(defects) > 0"), "defects", "plan_json"
    )
    return invalid_plans.select("plan_id", "defects", "plan_json")


def validate_plans(runs: DataFrame, quarantine_path: str) -> DataFrame:
    """Write invalid plans to `quarantine_path` and return `(plan_id, defect)`."""
    quarantine_path = require_path(quarantine_path, "quarantine path")
    invalid_plans = find_invalid_plans(runs)
    invalid_plans.write.parquet(quarantine_path, mode="overwrite")
    quarantined_plans = runs.sparkSession.read.schema(invalid_plans.schema).parquet(
        quarantine_path
    )
    return quarantined_plans.selectExpr("plan_id", "explode(defects) AS defect")
