"""Audit trail of every run that contributed to a dataset's current contents."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabletrace.history.provenance import get_dataset_accesses, match_reads_to_writers
from tabletrace.history.runs import get_dataset_runs
from tabletrace.operators.columns import grouped
from tabletrace.operators.joins import prepare_join_side
from tabletrace.operators.propagation import find_all_origins
from tabletrace.scratch import reliable_checkpoint


def build_audit_trail(runs: DataFrame) -> DataFrame:
    """Trace each dataset's current run back through all of its upstream runs.

    Returns `(dataset, plan_id, run_dataset, ts, hops, is_overwritten)`. A run depends on the latest
    prior write to each of its inputs, including its own target. `is_overwritten` indicates that the
    run's output has since been replaced.
    """
    summaries = reliable_checkpoint(
        get_dataset_runs(runs).select("plan_id", "ts", "dataset", "inputs")
    )
    upstream_edges = (
        match_reads_to_writers(get_dataset_accesses(summaries))
        .where("writer IS NOT NULL")
        .selectExpr("plan_id AS source", "writer.plan_id AS target")
    )
    current_runs = prepare_join_side(
        grouped(summaries, ["dataset"], origin="max(struct(ts, plan_id)).plan_id")
    )
    run_details = summaries.join(current_runs, "dataset").selectExpr(
        "plan_id AS node",
        "dataset AS run_dataset",
        "ts",
        "plan_id != origin AS is_overwritten",
    )
    return (
        find_all_origins(upstream_edges, current_runs.selectExpr("origin AS node"))
        .join(current_runs, "origin")
        .join(prepare_join_side(run_details), "node")
        .selectExpr(
            "dataset", "node AS plan_id", "run_dataset", "ts", "hops", "is_overwritten"
        )
    )
