"""Match reads to their source writes, and detect overwrite conflicts and schema mismatches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabletrace.functions.arrays import (
    except_structs,
    lookup_first,
    flat_map,
    build_hash_index,
    let,
)
from tabletrace.functions.times import millis_between
from tabletrace.history.runs import (
    INPUT_DATASETS,
    get_dataset_runs,
    paths_to_datasets,
    typed_columns,
)
from tabletrace.operators.columns import with_columns_evaluated_once
from tabletrace.operators.ordered import (
    OrderedGroups,
    running_last,
    build_ordered_groups,
)
from tabletrace.plans.distinct import deduplicate_plans, join_results_to_runs
from tabletrace.plans.documents import parse_readable_plans
from tabletrace.plans.structure import ATTRIBUTE_INDEX, WRITTEN_ATTR_IDS


def get_dataset_accesses(dataset_runs: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode `get_dataset_runs` output into `(dataset, is_write, ts, plan_id, *extra_columns)`."""
    return dataset_runs.selectExpr(
        "posexplode(concat(array(dataset), inputs)) AS (pos, dataset)",
        "ts",
        "plan_id",
        *extra_columns,
    ).selectExpr("* EXCEPT (pos)", "pos = 0 AS is_write")


def build_access_timelines(accesses: DataFrame) -> OrderedGroups:
    """Order each dataset's accesses by timestamp, with reads before writes on ties.

    This lets reads be matched to writes in a single pass. A join would pair every read of a
    frequently accessed dataset with all of its writes.
    """
    return build_ordered_groups(accesses, ["dataset"], ["ts", "is_write", "plan_id"])


def match_reads_to_writers(accesses: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each read with a `writer` struct for the latest strictly earlier write, or null."""
    writer_struct = (
        f"IF(is_write, struct({', '.join(('plan_id', 'ts', *extra_columns))}), NULL)"
    )
    return (
        build_access_timelines(accesses)
        .with_earlier(writer=running_last(writer_struct))
        .rows.where("NOT is_write")
    )


def run_input_provenance(runs: DataFrame) -> DataFrame:
    """Return `(plan_id, input_dataset, writer_plan_id, age_ms)` for every input of every run."""
    return match_reads_to_writers(
        get_dataset_accesses(get_dataset_runs(runs))
    ).selectExpr(
        "plan_id",
        "dataset AS input_dataset",
        "writer.plan_id AS writer_plan_id",
        f"{millis_between('writer.ts', 'ts')} AS age_ms",
    )


def overwrite_conflicts(runs: DataFrame) -> DataFrame:
    """Find writes that overwrote another job's output, and flag whether it had been read."""
    history = build_access_timelines(
        get_dataset_accesses(get_dataset_runs(runs), "app_name")
    ).with_earlier(
        lost=running_last("IF(is_write, struct(plan_id, app_name, ts), NULL)"),
        last_read=running_last("IF(is_write, NULL, ts)"),
    )
    return history.rows.where("is_write AND app_name != lost.app_name").selectExpr(
        "dataset",
        "plan_id",
        "app_name",
        "lost.plan_id AS lost_plan_id",
        "lost.app_name AS lost_app_name",
        f"{millis_between('lost.ts', 'ts')} AS survived_ms",
        "coalesce(last_read > lost.ts, false) AS was_read",
    )


def broken_column_reads(runs: DataFrame) -> DataFrame:
    """Find input columns that are `missing` or have a different type in the upstream write."""
    plans = parse_readable_plans(
        deduplicate_plans(runs), "scans", "steps", "attributes"
    )
    plans = with_columns_evaluated_once(plans, **ATTRIBUTE_INDEX)
    input_scans = f"filter(scans, scan -> array_contains({paths_to_datasets('scan.inputSources')}, input))"
    expected_columns = typed_columns(flat_map(input_scans, "scan", "scan.output"))
    write_struct = f"struct(dataset, true AS is_write, {typed_columns(WRITTEN_ATTR_IDS)} AS columns)"
    read_struct = (
        f"struct(input AS dataset, false AS is_write, {expected_columns} AS columns)"
    )
    accesses = join_results_to_runs(
        runs,
        plans,
        f"concat(array({write_struct}), transform({INPUT_DATASETS}, input -> {read_struct})) AS accesses",
    ).selectExpr("plan_id", "ts", "inline(accesses)")

    mismatch_struct = let(
        "written",
        lookup_first("by_name", "column.name", "name"),
        """struct(
            column.name AS column_name,
            IF(written IS NULL, 'missing', 'type_differs') AS problem,
            column.type AS read_type,
            written.type AS written_type)""",
    )
    mismatches = let(
        "by_name",
        build_hash_index("writer.columns", "name"),
        f"transform({except_structs('columns', 'writer.columns')}, column -> {mismatch_struct})",
    )
    return (
        match_reads_to_writers(accesses, "columns")
        .where("columns != writer.columns")
        .selectExpr(
            "plan_id",
            "dataset AS input_dataset",
            "writer.plan_id AS writer_plan_id",
            f"inline({mismatches})",
        )
        .select(
            "plan_id",
            "input_dataset",
            "column_name",
            "writer_plan_id",
            "problem",
            "read_type",
            "written_type",
        )
    )
