"""Monitoring reports, estimates and models over a directory of Parquet tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tabletrace.monitoring import estimates, models, summaries
from tabletrace.scratch import scratch_folder
from tabletrace.sources.tables import split_by_date, load_runs, load_table

# Default cutoff: models train on runs before this date and score the rest.
FIRST_SCORED_DAY = date(2025, 3, 17)


def application_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count confirmed plans, unconfirmed plans and rejected events per application."""
    return summaries.application_summary(
        load_table(spark, data_dir, "recorder_messages")
    )


def daily_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count runs, failures and rows written per day and job."""
    return summaries.daily_run_summary(*_load_runs_and_messages(spark, data_dir))


def run_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that took more than three times the median duration for their dataset."""
    return summaries.find_duration_outliers(*_load_runs_and_messages(spark, data_dir))


def approx_pages_per_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct pages viewed per domain."""
    return estimates.estimate_pages_per_domain(
        load_table(spark, data_dir, "page_views")
    )


def approx_dataset_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many launches read each dataset, per week and overall, from daily summaries."""
    summary_path = scratch_folder(spark, "reader-summaries")
    estimates.write_reader_summaries(load_runs(spark, data_dir), summary_path)
    return estimates.estimate_weekly_readers(spark, summary_path)


def approx_run_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate write duration quantiles per job."""
    return estimates.estimate_duration_quantiles(
        *_load_runs_and_messages(spark, data_dir)
    )


def approx_hot_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the source columns used by the most runs."""
    return estimates.find_frequent_source_columns(load_runs(spark, data_dir))


def run_failure_model(
    spark: SparkSession, data_dir: str, first_scored_day: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Train on runs before `first_scored_day` and score the failure risk of the rest."""
    train_df, scoring_df = _split_features(spark, data_dir, first_scored_day)
    model_path = scratch_folder(spark, "failure-model")
    models.train_failure_model(train_df, model_path)
    return models.score_failure_risk(scoring_df, model_path)


def run_duration_model(
    spark: SparkSession, data_dir: str, first_scored_day: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Train on runs before `first_scored_day` and predict the duration of the rest."""
    train_df, scoring_df = _split_features(spark, data_dir, first_scored_day)
    model_path = scratch_folder(spark, "duration-model")
    models.train_duration_model(train_df, model_path)
    return models.predict_durations(scoring_df, model_path)


def plan_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster jobs by plan structure."""
    return models.cluster_plan_shapes(load_runs(spark, data_dir))


def _load_runs_and_messages(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_runs(spark, data_dir), load_table(spark, data_dir, "recorder_messages")


def _split_features(
    spark: SparkSession, data_dir: str, day: date
) -> tuple[DataFrame, DataFrame]:
    return split_by_date(
        models.build_run_features(*_load_runs_and_messages(spark, data_dir)), "ts", day
    )
