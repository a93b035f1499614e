"""Failure impact analysis: runs that must be rerun because they depend on a failed write."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabletrace.history.provenance import get_dataset_accesses, match_reads_to_writers
from tabletrace.history.runs import get_dataset_runs
from tabletrace.monitoring.outcomes import with_outcomes
from tabletrace.operators.columns import grouped
from tabletrace.operators.propagation import find_nearest_origin
from tabletrace.scratch import reliable_checkpoint


def failed_run_fallout(runs: DataFrame, messages: DataFrame) -> DataFrame:
    """Find failed runs and all runs downstream of them.

    Returns `(plan_id, dataset, hops, failed_plan_id, is_current)`. A run depends on the writes that
    it read, excluding those to its own output dataset. `failed_plan_id` is the nearest failed run
    and `hops` is the distance to it.
    """
    summaries = reliable_checkpoint(with_outcomes(get_dataset_runs(runs), messages))
    # A failed run is its own nearest failure, so its inputs can be ignored.
    inputs_expr = "IF(failed, array(), array_remove(inputs, dataset)) AS inputs"
    dependencies = (
        match_reads_to_writers(
            get_dataset_accesses(
                summaries.selectExpr("plan_id", "ts", "dataset", inputs_expr)
            )
        )
        .where("writer IS NOT NULL")
        .selectExpr("writer.plan_id AS source", "plan_id AS target")
    )
    failed_runs = summaries.where("failed").selectExpr("plan_id AS node")
    affected_runs = find_nearest_origin(dependencies, failed_runs).toDF(
        "plan_id", "failed_plan_id", "hops"
    )
    current_runs = grouped(
        summaries, ["dataset"], plan_id="max(struct(ts, plan_id)).plan_id"
    )
    return (
        affected_runs.join(summaries.select("plan_id", "dataset"), "plan_id")
        .join(current_runs.selectExpr("plan_id", "true AS is_last"), "plan_id", "left")
        .selectExpr(
            "plan_id",
            "dataset",
            "hops",
            "failed_plan_id",
            "is_last IS TRUE AS is_current",
        )
    )
