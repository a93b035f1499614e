"""Exact application summaries, daily run summaries, write audits and duration outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabletrace.functions.times import format_day
from tabletrace.monitoring.outcomes import with_event_fields, with_outcomes
from tabletrace.operators.columns import grouped
from tabletrace.operators.joins import prepare_join_side
from tabletrace.operators.ordered import exact_medians
from tabletrace.plans.distinct import deduplicate_plans, join_results_to_runs
from tabletrace.plans.documents import select_per_run, parse_plans, parse_readable_plans
from tabletrace.plans.full import FULL_LINEAGE, trace_plans
from tabletrace.recorders.pairing import classify_messages
from tabletrace.scratch import reliable_checkpoint


def application_summary(messages: DataFrame) -> DataFrame:
    """Count paired, failed and unpaired plans and rejected events per application."""
    classified = classify_messages(with_event_fields(messages), "sent_at", "failed")
    is_plan = "kind = 'plan'"
    is_paired = "verdict = 'paired'"
    return grouped(
        classified,
        ["application_id"],
        n_plans=f"count_if({is_plan})",
        n_paired=f"count_if({is_paired})",
        n_unpaired_plans=f"count_if({is_plan}) - count_if({is_paired})",
        n_rejected_events=f"count_if(NOT {is_paired})",
        n_failed=f"count_if({is_paired} AND failed)",
        is_waiting=f"NOT max(IF({is_plan}, seq, NULL)) <=> max(IF({is_paired}, plan_seq, NULL))",
        first_sent="min(sent_at)",
        last_sent="max(sent_at)",
    )


def daily_run_summary(runs: DataFrame, messages: DataFrame) -> DataFrame:
    """Count total, unreadable, failed and unconfirmed runs and rows written per day and job."""
    parsed_runs = select_per_run(
        parse_plans(runs),
        "app_name",
        "application_id",
        "dataset",
        f"{format_day('ts')} AS run_date",
    )
    return grouped(
        with_outcomes(parsed_runs, messages),
        ["run_date", "app_name"],
        n_runs="count(1)",
        n_launches="count(DISTINCT application_id)",
        n_unreadable="count_if(dataset IS NULL)",
        n_targets="count(DISTINCT dataset)",
        n_failed="count_if(failed)",
        n_unconfirmed="count_if(failed IS NULL)",
        rows_written="coalesce(sum(rows_written), 0)",
    )


def build_write_audit(runs: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the full column lineage of each write with its job, timestamp and outcome."""
    run_lineage = join_results_to_runs(
        runs, trace_plans(deduplicate_plans(runs)), f"{FULL_LINEAGE} AS lineage"
    )
    run_lineage = run_lineage.select(
        "plan_id", "application_id", "app_name", "ts", "lineage"
    )
    return with_outcomes(run_lineage, messages).selectExpr(
        "* EXCEPT (lineage)", "inline(lineage)"
    )


def find_duration_outliers(
    runs: DataFrame, messages: DataFrame, factor: float = 3, min_runs: int = 5
) -> DataFrame:
    """Find runs that took more than `factor` times the exact median duration for their dataset."""
    writes = select_per_run(parse_readable_plans(runs), "application_id", "dataset")
    durations = with_outcomes(writes, messages).where("duration_ns IS NOT NULL")
    durations = reliable_checkpoint(
        durations.select("plan_id", "dataset", "duration_ns")
    )
    medians = exact_medians(durations, "dataset", "duration_ns").where(
        f"n_values >= {min_runs:d}"
    )
    return (
        durations.join(prepare_join_side(medians), "dataset")
        .where(f"duration_ns > {float(factor)!r} * median")
        .selectExpr(
            "plan_id",
            "dataset",
            "duration_ns",
            "median AS median_ns",
            "duration_ns / median AS ratio",
        )
    )
