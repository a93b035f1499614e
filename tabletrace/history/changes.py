"""Diff each version of a job against its previous version.

IDs are not comparable across plans, so each version is first decomposed into *elements*: every
operation with its conditions and settings, and every output column with its formula and type. A
shared subexpression is a separate element that others reference by digest, which keeps the size of
each definition bounded by the size of its plan. Elements common to both versions are dropped, and
the rest are matched by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabletrace.functions.arrays import (
    lookup_first,
    build_hash_index,
    coalesce_to_empty,
)
from tabletrace.history.versions import assign_version_numbers
from tabletrace.operators.columns import with_columns_evaluated_once, grouped
from tabletrace.operators.parallelism import repartition_fixed
from tabletrace.plans.distinct import deduplicate_plans
from tabletrace.plans.formulas import (
    formula_from_pieces_sql,
    with_subexpression_aliases,
    with_formula_definitions,
)
from tabletrace.plans.full import attribute_node, nodes_from_refs, trace_plans
from tabletrace.plans.structure import lookup_attribute_sql
from tabletrace.scratch import reliable_checkpoint

_RAW_STEPS = """from_json(
    plan_json, 'operations STRUCT<other: ARRAY<STRUCT<id: STRING, params: MAP<STRING, STRING>>>>'
).operations.other"""

_VERSION_PAIR_COLUMNS = ("dataset", "version_no", "plan_id", "previous_plan_id", "ts")


def diff_plan_versions(runs: DataFrame) -> DataFrame:
    """Return one row per `added`, `removed` or `altered` element, with its old and new definitions.

    A version that differs only in IDs, ordering or unused parts yields a single `restated` row.
    """
    plans = reliable_checkpoint(deduplicate_plans(runs))
    version_pairs = reliable_checkpoint(
        _pair_consecutive_versions(assign_version_numbers(runs, plans))
    )
    weighted_plan_keys = version_pairs.selectExpr(
        *_VERSION_PAIR_COLUMNS,
        "stack(2, previous_plan_key, -1, plan_key, 1) AS (plan_key, weight)",
    )
    elements = _elements(
        repartition_fixed(plans.join(weighted_plan_keys, "plan_key", "left_semi"))
    )

    element_keys = [*_VERSION_PAIR_COLUMNS, "element_kind", "element"]
    count_deltas = grouped(
        weighted_plan_keys.join(elements, "plan_key").selectExpr(
            "*", "inline(elements)"
        ),
        [*element_keys, "definition"],
        surplus="int(sum(weight))",
    ).where("surplus != 0")
    # The collected lists are bounded: each holds elements from at most two plans.
    changed_definitions = grouped(
        count_deltas,
        element_keys,
        old_definition="sort_array(flatten(collect_list(array_repeat(definition, -surplus))))",
        new_definition="sort_array(flatten(collect_list(array_repeat(definition, surplus))))",
    )
    changes = changed_definitions.selectExpr(
        *element_keys, "inline(arrays_zip(old_definition, new_definition))"
    )
    change_kind = """CASE
        WHEN element IS NULL THEN 'restated'
        WHEN old_definition IS NULL THEN 'added'
        WHEN new_definition IS NULL THEN 'removed'
        ELSE 'altered' END"""
    return version_pairs.join(changes, list(_VERSION_PAIR_COLUMNS), "left").selectExpr(
        *_VERSION_PAIR_COLUMNS,
        "coalesce(element_kind, 'plan') AS element_kind",
        "element",
        f"{change_kind} AS change_kind",
        "old_definition",
        "new_definition",
    )


def _pair_consecutive_versions(versions: DataFrame) -> DataFrame:
    previous_versions = versions.selectExpr(
        "dataset",
        "version_no + 1 AS version_no",
        "first_plan_id AS previous_plan_id",
        "plan_key AS previous_plan_key",
    )
    new_versions = versions.withColumnsRenamed(
        {"first_plan_id": "plan_id", "first_ts": "ts"}
    )
    return new_versions.join(previous_versions, ["dataset", "version_no"])


def _elements(plans: DataFrame) -> DataFrame:
    """Return each plan's operations, columns and shared expressions as `(plan_key, elements)`."""
    plans = with_subexpression_aliases(
        with_formula_definitions(trace_plans(plans, "constants"))
    )
    plans = with_columns_evaluated_once(
        plans, raw_steps=build_hash_index(coalesce_to_empty(_RAW_STEPS))
    )
    alias_definition = (
        f"concat(node.abbreviation, ' = ', {_render_formula('node.pieces')})"
    )
    typed_formula = f"concat_ws(': ', {_render_node_formula(attribute_node('id'))}, {lookup_attribute_sql('id')}.dataType)"
    scan_element = _element_struct(
        "operation", "'Scan'", f"concat_ws(', ', {_names('scan.output')})"
    )
    step_element = _element_struct("operation", "step.name", _step_definition())
    column_element = _element_struct(
        "column", f"{lookup_attribute_sql('id')}.name", typed_formula
    )
    elements = f"""concat(
        transform(scans, scan -> {scan_element}),
        transform(reachable_steps, step -> {step_element}),
        transform(written, id -> {column_element}),
        transform(shared, node -> {_element_struct("expression", "node.name", alias_definition)}))"""
    return plans.selectExpr("plan_key", f"{elements} AS elements")


def _step_definition() -> str:
    """Build SQL that renders a step's literal settings, conditions and any projected columns."""
    params = f"map_entries({lookup_first('raw_steps', 'step.id')}.params)"
    settings = f"""sort_array(transform(
        filter({params}, param -> NOT param.value RLIKE '"__(attr|expr)Id"'),
        param -> concat(param.key, '=', param.value)))"""
    refs = f"concat(array(step.params.condition), {coalesce_to_empty('step.params.groupingExpressions')})"
    conditions = f"transform(array_compact({nodes_from_refs(refs)}), node -> {_render_node_formula('node')})"
    columns = f"IF(step.name = 'Project', {_names('step.output')}, NULL)"
    return f"concat_ws(', ', {settings}, {conditions}, {columns})"


def _element_struct(kind: str, name: str, definition: str) -> str:
    return f"""named_struct(
        'element_kind', '{kind}', 'element', coalesce({name}, '?'), 'definition', {definition})"""


def _render_node_formula(node: str) -> str:
    return _render_formula(f"array({node})")


def _render_formula(fragments: str) -> str:
    return f"coalesce({formula_from_pieces_sql(fragments)}, '<loop>')"


def _names(attr_ids: str) -> str:
    return f"sort_array(transform({attr_ids}, id -> {lookup_attribute_sql('id')}.name))"
