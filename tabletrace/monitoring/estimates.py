"""Approximate aggregations that merge bounded-size sketches instead of shuffling raw values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabletrace.functions.times import format_month
from tabletrace.history.runs import get_dataset_runs
from tabletrace.monitoring.outcomes import with_outcomes
from tabletrace.operators.columns import grouped
from tabletrace.plans.distinct import deduplicate_plans, explode_results_per_run
from tabletrace.plans.full import WRITTEN_SOURCES, trace_plans
from tabletrace.scratch import checkpointed_with
from tabletrace.sources.filesystem import require_path

# 2^15 registers: a standard error of about 0.6%, in at most 32 KiB.
_DISTINCT_SKETCH = "hll_sketch_agg(hashed, 15)"
# A quantile's rank error is at most the row count divided by this value.
_QUANTILE_ACCURACY = 1000

_READER_SCHEMA = (
    "dataset STRING, day DATE, n_runs BIGINT, launches BINARY, month STRING"
)


def estimate_pages_per_domain(page_views: DataFrame) -> DataFrame:
    """Estimate the distinct page titles per domain, as `(domain_code, n_rows, approx_pages)`."""
    hashed_titles = page_views.selectExpr("domain_code", _hash_sql("page_title"))
    estimate_sql = f"hll_sketch_estimate({_DISTINCT_SKETCH})"
    return grouped(
        hashed_titles, ["domain_code"], n_rows="count(1)", approx_pages=estimate_sql
    )


def write_reader_summaries(runs: DataFrame, path: str) -> None:
    """Write daily counts of the runs reading each dataset, with a sketch of their application ids."""
    path = require_path(path, "summary path")
    reads = get_dataset_runs(runs).selectExpr(
        "explode(inputs) AS dataset",
        "CAST(ts AS DATE) AS day",
        _hash_sql("application_id"),
    )
    summaries = grouped(
        reads, ["dataset", "day"], n_runs="count(1)", launches=_DISTINCT_SKETCH
    ).selectExpr("*", f"{format_month('day')} AS month")
    summaries.write.parquet(path, mode="overwrite", partitionBy="month")


def estimate_weekly_readers(spark: SparkSession, path: str) -> DataFrame:
    """Roll up the stored summaries to `(dataset, week_start, n_runs, approx_launches)`.

    A null `week_start` marks the all-time total.
    """
    summaries = spark.read.schema(_READER_SCHEMA).parquet(path)
    return grouped(
        summaries.selectExpr(
            "*", "explode(array(trunc(day, 'WEEK'), NULL)) AS week_start"
        ),
        ["dataset", "week_start"],
        n_runs="sum(n_runs)",
        approx_launches="hll_sketch_estimate(hll_union_agg(launches))",
    )


def estimate_duration_quantiles(runs: DataFrame, messages: DataFrame) -> DataFrame:
    """Return `(app_name, n_runs, p50_ns, p90_ns, p99_ns)` over all runs with a duration.

    Plans are not read.
    """
    distinct_runs = runs.select("plan_id", "application_id", "app_name").distinct()
    return grouped(
        with_outcomes(distinct_runs, messages).where("duration_ns IS NOT NULL"),
        ["app_name"],
        n_runs="count(1)",
        found=f"percentile_approx(duration_ns, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})",
    ).selectExpr(
        "app_name",
        "n_runs",
        "found[0] AS p50_ns",
        "found[1] AS p90_ns",
        "found[2] AS p99_ns",
    )


def find_frequent_source_columns(
    runs: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Return `(dataset, column_name, approx_runs)` for sources with at least `min_share` of usages.

    A usage is a run that writes output derived from the column. The counts are actually exact:
    map-side partial aggregation shuffles no more data than sketches would, and avoids merging
    all of them in a single task.
    """
    usages = explode_results_per_run(
        runs, trace_plans(deduplicate_plans(runs)), WRITTEN_SOURCES
    )
    counts, metrics = checkpointed_with(
        grouped(usages, ["dataset", "column_name"], approx_runs="count(1)"),
        n_uses="coalesce(sum(approx_runs), 0)",
    )
    return counts.where(f"approx_runs >= {min_share * metrics['n_uses']!r}")


def _hash_sql(column: str) -> str:
    # Hash the values because the sketch skips empty strings. Nulls must stay null.
    return f"IF({column} IS NULL, NULL, xxhash64({column})) AS hashed"
