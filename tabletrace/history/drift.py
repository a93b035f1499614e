"""Detect schema and column lineage changes between consecutive writes of a dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabletrace.functions.arrays import (
    except_structs,
    lookup_first,
    build_hash_index,
    let,
    coalesce_to_empty,
)
from tabletrace.history.runs import RUN_ORDER, typed_columns
from tabletrace.operators.columns import with_columns_evaluated_once, grouped
from tabletrace.operators.ordered import running_last, build_ordered_groups, running_sum
from tabletrace.plans.distinct import deduplicate_plans, join_results_to_runs
from tabletrace.plans.documents import parse_readable_plans
from tabletrace.plans.full import COLUMN_LINKS, trace_plans
from tabletrace.plans.structure import ATTRIBUTE_INDEX, WRITTEN_ATTR_IDS


def schema_drift(runs: DataFrame) -> DataFrame:
    """Return the columns each run `added`, `removed` or `retyped`, ignoring case and order."""
    plans = parse_readable_plans(
        deduplicate_plans(runs), "scans", "steps", "attributes"
    )
    plans = with_columns_evaluated_once(plans, **ATTRIBUTE_INDEX)
    schemas = join_results_to_runs(
        runs, plans, "dataset", f"{typed_columns(WRITTEN_ATTR_IDS)} AS columns"
    )
    schemas = schemas.select("dataset", *RUN_ORDER, "columns")
    schema_pairs = build_ordered_groups(schemas, ["dataset"], RUN_ORDER).with_earlier(
        before=running_last("columns")
    )
    changed_schemas = with_columns_evaluated_once(
        schema_pairs.rows.where("before != columns"),
        old_index=build_hash_index("before", "name"),
        new_index=build_hash_index("columns", "name"),
    )
    change = """struct(
        name AS column_name,
        CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'retyped' END
            AS change_kind,
        old.type AS old_type,
        new.type AS new_type)"""
    for side in ("old", "new"):
        change = let(side, lookup_first(f"{side}_index", "name", "name"), change)
    old_only = except_structs("before", "columns")
    new_only = except_structs("columns", "before")
    changes = (
        f"transform(array_union({old_only}.name, {new_only}.name), name -> {change})"
    )
    return changed_schemas.selectExpr("dataset", "plan_id", "ts", f"inline({changes})")


def lineage_history(runs: DataFrame) -> DataFrame:
    """Return the validity intervals of each column lineage link. `valid_to` is null while active.

    Links are exploded into rows only when they are added or removed, rather than for every run.
    """
    links = join_results_to_runs(
        runs,
        trace_plans(deduplicate_plans(runs)),
        "dataset",
        f"{COLUMN_LINKS} AS links",
    )
    writes = build_ordered_groups(
        links.select("dataset", *RUN_ORDER, "links"), ["dataset"], RUN_ORDER
    )
    added_links = except_structs("links", coalesce_to_empty("before"))
    removed_links = except_structs(coalesce_to_empty("before"), "links")
    change_events = (
        writes.with_earlier(before=running_last("links"), run_no=running_sum("1"))
        .rows.where("NOT before <=> links")
        .selectExpr(
            "dataset",
            "run_no",
            "plan_id",
            "ts",
            f"""inline(concat(
                transform({added_links}, link -> struct(link AS link, true AS opens)),
                transform({removed_links}, link -> struct(link AS link, false AS opens))))""",
        )
    )
    # Links still active in the latest run get a synthetic closing event with a null timestamp.
    latest_links = f"max_by(links, struct({', '.join(RUN_ORDER)}))"
    closing_events = grouped(
        writes.rows, ["dataset"], run_no="count(1)", links=latest_links
    ).selectExpr("dataset", "run_no", "explode(links) AS link", "false AS opens")
    intervals = build_ordered_groups(
        change_events.unionByName(closing_events, allowMissingColumns=True),
        ["dataset", "link"],
        ["run_no"],
    ).with_earlier(start=running_last("IF(opens, struct(run_no, plan_id, ts), NULL)"))
    return intervals.rows.where("NOT opens").selectExpr(
        "dataset",
        "link.*",
        "start.plan_id AS first_plan_id",
        "start.ts AS valid_from",
        "ts AS valid_to",
        "run_no - start.run_no AS n_runs",
    )
