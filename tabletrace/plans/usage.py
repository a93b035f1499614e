"""Source column usage: conditions, join keys, unused columns and lineage coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabletrace.functions.arrays import (
    reachable_nodes,
    distinct_structs,
    except_structs,
    flat_map,
    let,
)
from tabletrace.operators.columns import with_columns_evaluated_once, grouped
from tabletrace.plans.direct import with_lineage
from tabletrace.plans.distinct import (
    deduplicate_plans,
    join_results_to_runs,
    explode_results_per_run,
)
from tabletrace.plans.full import (
    FULL_LINEAGE,
    WRITTEN_NODES,
    normalize_sources_sql,
    node_derivations_sql,
    inputs_of,
    is_attribute,
    nodes_from_refs,
    scan_sources_sql,
    node_sources_sql,
    trace_plans,
    upstream_nodes_sql,
    with_derivations,
)


def _parameter_nodes_sql(step_name: str, refs: str) -> str:
    steps = f"filter(reachable_steps, step -> step.name = '{step_name}')"
    return flat_map(steps, "step", nodes_from_refs(refs))


# Nodes used as filter predicates, join conditions and grouping keys, by usage type.
_CONDITION_NODES = {
    "filter": _parameter_nodes_sql("Filter", "array(step.params.condition)"),
    "join": _parameter_nodes_sql("Join", "array(step.params.condition)"),
    "group": _parameter_nodes_sql("Aggregate", "step.params.groupingExpressions"),
}


def condition_lineage(runs: DataFrame) -> DataFrame:
    """Return the source columns that each run filters, joins or groups on.

    The output columns are `(plan_id, used_for, source_column, source_dataset)`.
    """
    usages = (
        f"""transform({node_sources_sql(upstream_nodes_sql(nodes))}, source -> named_struct(
            'used_for', '{usage_type}',
            'source_column', source.source_column,
            'source_dataset', source.source_dataset))"""
        for usage_type, nodes in _CONDITION_NODES.items()
    )
    distinct_usages = distinct_structs(f"concat({', '.join(usages)})")
    return explode_results_per_run(
        runs, trace_plans(deduplicate_plans(runs)), distinct_usages
    )


def unused_source_columns(runs: DataFrame) -> DataFrame:
    """Return `(dataset, column_name, n_runs, last_read)` for columns scanned but never used."""
    required_nodes = f"concat({WRITTEN_NODES}, {', '.join(_CONDITION_NODES.values())})"
    scanned_columns = normalize_sources_sql(scan_sources_sql("flatten(scan_index)"))
    plans = with_columns_evaluated_once(
        trace_plans(deduplicate_plans(runs)),
        used=normalize_sources_sql(
            node_sources_sql(upstream_nodes_sql(required_nodes))
        ),
    )
    column_reads = (
        join_results_to_runs(
            runs, plans, "used", f"{except_structs(scanned_columns, 'used')} AS unused"
        )
        .selectExpr(
            "ts",
            "size(used) AS n_used",
            "posexplode(concat(used, unused)) AS (pos, source)",
        )
        .selectExpr("source.*", "ts", "pos < n_used AS is_used")
    )
    usage = grouped(
        column_reads,
        ["dataset", "column_name"],
        n_runs="count(1)",
        last_read="max(ts)",
        is_used="bool_or(is_used)",
    )
    return usage.where("NOT is_used").drop("is_used")


def join_key_usage(runs: DataFrame) -> DataFrame:
    """Count the runs and jobs that join on each unordered pair of source columns."""
    plans = trace_plans(deduplicate_plans(runs)).where(
        "array_contains(steps.name, 'Join')"
    )

    def function_args_sql(nodes: str) -> str:
        return inputs_of(f"filter({nodes}, node -> NOT {is_attribute('node')})")

    condition_derivations = node_derivations_sql(
        reachable_nodes(
            _CONDITION_NODES["join"], function_args_sql, "size(derivations)"
        )
    )
    is_equality = "call.name = 'equalto' AND size(call.inputs) = 2"
    plans = with_columns_evaluated_once(
        plans, equalities=f"filter({condition_derivations}, call -> {is_equality})"
    )
    operand_sources = f"transform(equality.inputs, side -> {normalize_sources_sql(node_sources_sql(upstream_nodes_sql('array(side)')))})"
    key_pair = "named_struct('a', least(one, other), 'b', greatest(one, other))"
    key_pairs = let(
        "sides",
        operand_sources,
        flat_map("sides[0]", "one", f"transform(sides[1], other -> {key_pair})"),
    )
    plans = with_columns_evaluated_once(
        plans, compared=flat_map("equalities", "equality", key_pairs)
    )
    pairs_per_run = join_results_to_runs(
        runs, plans, f"{distinct_structs('compared')} AS pairs"
    )
    join_keys = pairs_per_run.selectExpr("app_name", "inline(pairs)").selectExpr(
        "a.dataset AS dataset_a",
        "a.column_name AS column_a",
        "b.dataset AS dataset_b",
        "b.column_name AS column_b",
        "app_name",
    )
    return grouped(
        join_keys,
        ["dataset_a", "column_a", "dataset_b", "column_b"],
        n_runs="count(1)",
        n_jobs="count(DISTINCT app_name)",
    )


def lineage_coverage(runs: DataFrame) -> DataFrame:
    """Count the written columns per job that direct and full lineage trace to a source file."""
    plans = with_derivations(
        with_lineage(deduplicate_plans(runs)).where("output_source IS NOT NULL")
    )
    resolved_links = "filter(links, link -> link.source_dataset IS NOT NULL)"
    extra_source_links = "filter(links, (link, i) -> link.pos = get(links, i - 1).pos)"
    counts = join_results_to_runs(
        runs,
        with_columns_evaluated_once(plans, links=FULL_LINEAGE),
        "size(written) AS n_columns",
        "size(array_compact(lineage.source_dataset)) AS n_direct",
        f"size(array_distinct({resolved_links}.pos)) AS n_full",
        f"size(array_distinct({extra_source_links}.pos)) AS n_several",
    )
    sums = {
        name: f"sum({name})"
        for name in ("n_columns", "n_direct", "n_full", "n_several")
    }
    return grouped(counts, ["app_name"], n_runs="count(1)", **sums).selectExpr(
        "*", "try_divide(n_direct, n_columns) AS direct_share"
    )
