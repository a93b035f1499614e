"""Dataset catalog, direct dependencies and staleness checks."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabletrace.history.runs import get_current_inputs, get_dataset_runs
from tabletrace.operators.columns import grouped
from tabletrace.operators.joins import prepare_join_side
from tabletrace.scratch import reliable_checkpoint


def dataset_catalog(runs: DataFrame) -> DataFrame:
    """List each dataset with its role (`source`, `intermediate` or `terminal`) and usage stats."""
    accesses = get_dataset_runs(runs).selectExpr(
        "plan_id",
        "app_name",
        "ts",
        "posexplode(concat(array(dataset), inputs)) AS (pos, dataset)",
    )
    write_filter = "FILTER (WHERE pos = 0)"
    read_filter = "FILTER (WHERE pos > 0)"
    catalog = grouped(
        accesses,
        ["dataset"],
        n_writes=f"count(1) {write_filter}",
        n_reads=f"count(1) {read_filter}",
        n_reader_jobs="count(DISTINCT IF(pos > 0, app_name, NULL))",
        last_written=f"max(ts) {write_filter}",
        last_read=f"max(ts) {read_filter}",
        current_plan_id=f"(max(struct(ts, plan_id)) {write_filter}).plan_id",
    )
    role = """CASE
        WHEN n_writes = 0 THEN 'source'
        WHEN n_reads = 0 THEN 'terminal'
        ELSE 'intermediate' END"""
    return catalog.selectExpr(
        "dataset", f"{role} AS dataset_role", "* EXCEPT (dataset)"
    )


def dataset_dependencies(runs: DataFrame) -> DataFrame:
    """List each direct dependency with its run count, time range and whether it is current."""
    # A null source is a sentinel for the write itself, so its row holds the target's current run.
    reads = get_dataset_runs(runs).selectExpr(
        "explode(concat(inputs, array(NULL))) AS source_dataset",
        "dataset AS target_dataset",
        "ts",
        "plan_id",
    )
    edges = reliable_checkpoint(
        grouped(
            reads,
            ["source_dataset", "target_dataset"],
            n_runs="count(1)",
            first_ts="min(ts)",
            last_run="max(struct(ts, plan_id))",
        )
    )
    current_runs = edges.where("source_dataset IS NULL").selectExpr(
        "target_dataset", "last_run AS current_run"
    )
    return (
        edges.where("source_dataset IS NOT NULL")
        .join(current_runs, "target_dataset")
        .selectExpr(
            "source_dataset",
            "target_dataset",
            "n_runs",
            "first_ts",
            "last_run.ts AS last_ts",
            "last_run = current_run AS is_current",
        )
    )


def stale_datasets(runs: DataFrame) -> DataFrame:
    """Find datasets with a direct input that was overwritten after they were built."""
    current_runs = reliable_checkpoint(get_current_inputs(runs))
    reads = current_runs.selectExpr(
        "dataset", "ts AS written_at", "explode(inputs) AS input"
    )
    writes = prepare_join_side(current_runs.selectExpr("dataset AS input", "ts"))
    return grouped(
        reads.join(writes, "input").where("ts > written_at"),
        ["dataset", "written_at"],
        n_newer_inputs="count(1)",
        newest_input="min(struct(written_at - ts AS lead, input)).input",
        input_written_at="max(ts)",
    )
