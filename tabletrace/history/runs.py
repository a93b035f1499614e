"""Extract the input and output datasets of each run."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabletrace.functions.arrays import lookup_first, flat_map, build_hash_index, let
from tabletrace.functions.paths import path_to_dataset
from tabletrace.operators.columns import last_per_key
from tabletrace.operators.parallelism import repartition_fixed
from tabletrace.plans.documents import select_per_run, parse_readable_plans
from tabletrace.plans.structure import lookup_attribute_sql

RUN_ORDER = ("ts", "plan_id")


def paths_to_datasets(paths: str) -> str:
    """Build SQL that maps an array of paths to its distinct datasets."""
    return f"array_distinct(transform(array_compact({paths}), path -> {path_to_dataset('path')}))"


# SQL expression for the input datasets of a parsed plan.
INPUT_DATASETS = paths_to_datasets(flat_map("scans", "scan", "scan.inputSources"))


def typed_columns(attr_ids: str) -> str:
    """Build SQL for the `(name, type)` of the given attributes, deduplicated by lowercase name.

    Each name takes the type of its first occurrence. Requires `ATTRIBUTE_INDEX`.
    """
    column_struct = let(
        "entry",
        lookup_attribute_sql("id"),
        "struct(lower(entry.name) AS name, entry.dataType AS type)",
    )
    distinct_columns = f"""transform(array_compact(array_distinct(columns.name)), name ->
        {lookup_first("by_name", "name", "name")})"""
    distinct_columns = let(
        "by_name", build_hash_index("columns", "name"), distinct_columns
    )
    return let(
        "columns", f"transform({attr_ids}, id -> {column_struct})", distinct_columns
    )


def get_dataset_runs(runs: DataFrame) -> DataFrame:
    """Return one `(plan_id, app_name, application_id, ts, dataset, inputs)` per parseable run."""
    return select_per_run(
        parse_readable_plans(runs, "scans"),
        "app_name",
        "application_id",
        "ts",
        "dataset",
        f"{INPUT_DATASETS} AS inputs",
    )


def get_current_inputs(runs: DataFrame) -> DataFrame:
    """Return `(dataset, plan_id, ts, inputs)` for each dataset's latest run."""
    run_inputs = parse_readable_plans(runs, "scans").selectExpr(
        "dataset", "plan_id", "ts", f"{INPUT_DATASETS} AS inputs"
    )
    return last_per_key(run_inputs, ["dataset"], RUN_ORDER)


def get_current_runs(runs: DataFrame) -> DataFrame:
    """Return each dataset's latest `(plan_id, ts, plan_json)`, to avoid tracing older runs."""
    plans = parse_readable_plans(runs).select("dataset", "plan_id", "ts", "plan_json")
    return repartition_fixed(
        last_per_key(plans, ["dataset"], RUN_ORDER).drop("dataset"), "plan_id"
    )
