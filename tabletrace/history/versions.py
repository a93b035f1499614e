"""Identify the distinct versions of the logic that writes a dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabletrace.functions.arrays import let
from tabletrace.functions.json_text import fingerprint
from tabletrace.operators.columns import grouped
from tabletrace.operators.ordered import build_ordered_groups, running_sum
from tabletrace.plans.distinct import deduplicate_plans, join_results_to_runs
from tabletrace.plans.documents import parse_readable_plans

# The JSON fields that define a plan's logic. The plan ID and input paths are excluded.
PLAN_LOGIC_FIELDS = ("operations.other", "attributes", "expressions")


def plan_versions(runs: DataFrame) -> DataFrame:
    """Return `(dataset, version_no, first_plan_id, n_runs, first_ts, last_ts)` for each version.

    Runs share a version if their `PLAN_LOGIC_FIELDS` are equal as JSON values, even when another
    version ran in between. Versions are numbered in order of their first run.
    """
    return assign_version_numbers(runs, deduplicate_plans(runs)).drop("plan_key")


def assign_version_numbers(runs: DataFrame, distinct_plans: DataFrame) -> DataFrame:
    """Return the `plan_versions` columns plus each first run's `plan_key` in `distinct_plans`."""
    logic_fields = ", ".join(
        f"'{path}', try_variant_get(document, '$.{path}')" for path in PLAN_LOGIC_FIELDS
    )
    # The variant parser rejects documents with duplicate keys, so each gets its own version.
    version_key = let(
        "document",
        "try_parse_json(plan_json)",
        f"IF(document IS NULL, plan_key, {fingerprint(f'named_struct({logic_fields})')})",
    )
    versions = grouped(
        join_results_to_runs(
            runs,
            parse_readable_plans(distinct_plans),
            "dataset",
            f"{version_key} AS version",
        ),
        ["dataset", "version"],
        first_run="min(struct(ts, plan_id, plan_key))",
        n_runs="count(1)",
        last_ts="max(ts)",
    )
    ordered_versions = build_ordered_groups(versions, ["dataset"], ["first_run"])
    return ordered_versions.with_earlier(n_older=running_sum("1")).rows.selectExpr(
        "dataset",
        "int(n_older + 1) AS version_no",
        "first_run.plan_id AS first_plan_id",
        "n_runs",
        "first_run.ts AS first_ts",
        "last_ts",
        "first_run.plan_key",
    )
