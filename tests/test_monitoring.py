"""Test approximate aggregates against exact results and evaluate models on held-out runs."""

from __future__ import annotations

import numpy
import pytest

from tabletrace.monitoring import estimates, models, queries
from tabletrace.plain_sql import with_dependencies
from tests.support import (
    assert_rows,
    at,
    copy_plan,
    connect_duckdb,
    message,
    create_messages_df,
    plan,
    run,
    create_runs_df,
)


def run_reference_query(data_dir: str, dependencies: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(
            with_dependencies(
                f"-- uses: {dependencies}\n{sql}" if dependencies else sql
            )
        ).fetchall()


def assert_close_counts(estimated_df, expected_rows: list[tuple]) -> None:
    """Assert that the last column is within 5% or 2 (whichever is larger) and the rest are equal."""
    actual = {tuple(row[:-1]): row[-1] for row in estimated_df.collect()}
    assert actual == pytest.approx(
        {row[:-1]: row[-1] for row in expected_rows}, rel=0.05, abs=2
    )


def test_approx_pages_per_domain(spark, large_data_dir):
    sql = "SELECT domain_code, count(*), count(DISTINCT page_title) FROM page_views GROUP BY 1"
    estimated_df = queries.approx_pages_per_domain(spark, large_data_dir)
    assert_close_counts(estimated_df, run_reference_query(large_data_dir, "", sql))


def test_distinct_page_count_includes_empty_titles_and_excludes_nulls(spark):
    views_df = spark.createDataFrame(
        [(None, ""), ("a", None)], "domain_code STRING, page_title STRING"
    )
    assert_rows(
        estimates.estimate_pages_per_domain(views_df), [(None, 1, 1), ("a", 1, 0)]
    )


def test_approx_dataset_readers(spark, data_dir):
    sql = """SELECT input, date_trunc('week', ts)::DATE AS week,
                    count(*), count(DISTINCT application_id)
             FROM run_inputs GROUP BY GROUPING SETS ((input, week), (input))"""
    estimated_df = queries.approx_dataset_readers(spark, data_dir)
    assert_close_counts(estimated_df, run_reference_query(data_dir, "run_inputs", sql))


def test_approx_duration_quantiles(spark, large_data_dir):
    sql = "SELECT app_name, list(duration_ns) FROM run_outcomes WHERE duration_ns > 0 GROUP BY 1"
    durations = dict(run_reference_query(large_data_dir, "run_outcomes", sql))
    rows = queries.approx_run_duration_quantiles(spark, large_data_dir).collect()
    assert {row.app_name: row.n_runs for row in rows} == {
        k: len(v) for k, v in durations.items()
    }
    for app_name, count, *quantile_values in rows:
        for quantile, value in zip((0.5, 0.9, 0.99), quantile_values, strict=True):
            ranks = numpy.flatnonzero(numpy.sort(durations[app_name]) == value) + 1
            assert numpy.abs(ranks - quantile * count).min() <= 0.01 * count + 1


def test_approx_hot_source_columns(spark, data_dir):
    sql = "SELECT (dataset, column_name), count(*) FROM written_sources GROUP BY 1"
    expected = dict(run_reference_query(data_dir, "written_sources", sql))
    tolerance = 0.001 * sum(expected.values())
    actual = {
        row[:2]: row[2]
        for row in queries.approx_hot_source_columns(spark, data_dir).collect()
    }
    assert actual.keys() >= {
        column for column, count in expected.items() if count >= 2 * tolerance
    }
    assert all(expected[column] >= tolerance for column in actual)
    assert actual == pytest.approx(
        {column: expected[column] for column in actual}, abs=tolerance
    )


def test_failure_model_ranks_held_out_runs_and_is_calibrated(spark, large_data_dir):
    scored_pdf = queries.run_failure_model(spark, large_data_dir).toPandas()
    assert scored_pdf.risk.between(0, 1).all()
    labelled_pdf = scored_pdf.dropna()
    is_failed = labelled_pdf.failed.astype(bool)
    assert (
        numpy.greater.outer(
            labelled_pdf.risk[is_failed].values, labelled_pdf.risk[~is_failed].values
        ).mean()
        > 0.75
    )
    assert labelled_pdf.risk.mean() == pytest.approx(is_failed.mean(), abs=0.03)


def test_duration_model_outperforms_median_baseline_on_held_out_runs(spark, data_dir):
    scored_pdf = queries.run_duration_model(spark, data_dir).toPandas()
    assert (
        numpy.isfinite(scored_pdf.predicted_ns) & (scored_pdf.predicted_ns > 0)
    ).all()
    sql = f"SELECT median(duration_ns) FROM run_outcomes WHERE ts < '{queries.FIRST_SCORED_DAY}'"
    ((median,),) = run_reference_query(data_dir, "run_outcomes", sql)
    labelled_pdf = scored_pdf.dropna()
    model_error = (
        numpy.log(labelled_pdf.predicted_ns / labelled_pdf.duration_ns).abs().mean()
    )
    assert (
        model_error <= 0.8 * numpy.log(median / labelled_pdf.duration_ns).abs().mean()
    )


def test_models_handle_training_data_of_identical_successful_runs(spark, tmp_path):
    train_runs = [run(f"p{i}", copy_plan("in", "out")) for i in range(3)]
    events = [
        message(i, "event", row[0], {"durationNs": 5000})
        for i, row in enumerate(train_runs)
    ]
    runs_df = create_runs_df(
        spark, *train_runs, run("new", plan("other"), at(hours=5), job="New Job")
    )
    features_df = models.build_run_features(runs_df, create_messages_df(spark, *events))
    models.train_failure_model(features_df, str(tmp_path / "failure"))
    models.train_duration_model(features_df, str(tmp_path / "duration"))
    risks = models.score_failure_risk(features_df, str(tmp_path / "failure")).collect()
    durations = models.predict_durations(
        features_df, str(tmp_path / "duration")
    ).collect()
    assert [row.risk for row in risks] == pytest.approx([0] * 4, abs=0.01)
    assert [row.predicted_ns for row in durations] == pytest.approx([5000] * 4)


def test_clusters_have_low_variance_and_exact_centroid_distances(spark, data_dir):
    op_names = ("Project", "Filter", "Join", "Aggregate", "Union")
    count_exprs = ", ".join(
        f"count(*) FILTER (op_name = '{op_name}')" for op_name in op_names
    )
    sql = f"""SELECT plan_id, [count(*) FILTER (is_scan), {count_exprs}]
              FROM ordered_runs LEFT JOIN operations USING (plan_id) WHERE is_current GROUP BY 1"""
    op_counts = dict(run_reference_query(data_dir, "ordered_runs, operations", sql))
    clustered_pdf = queries.plan_shape_clusters(spark, data_dir).toPandas()
    assert sorted(clustered_pdf.plan_id) == sorted(op_counts)
    assert clustered_pdf.cluster_id.between(0, 7).all()
    for _, members_pdf in clustered_pdf.groupby("cluster_id"):
        points = numpy.log1p([op_counts[plan_id] for plan_id in members_pdf.plan_id])
        expected_distances = numpy.linalg.norm(points - points.mean(axis=0), axis=1)
        assert members_pdf.distance.values == pytest.approx(
            expected_distances, abs=1e-9
        )
    total_variance = numpy.log1p(list(op_counts.values())).var(axis=0).sum()
    assert (clustered_pdf.distance**2).mean() <= 0.4 * total_variance


@pytest.mark.parametrize("n_shapes", [1, 2])
def test_clustering_handles_fewer_plan_shapes_than_clusters(spark, n_shapes):
    documents = [copy_plan("in", "a"), copy_plan("in", "b"), plan("c")][: n_shapes + 1]
    runs_df = create_runs_df(
        spark, *(run(f"p{i}", document) for i, document in enumerate(documents))
    )
    assignments = models.cluster_plan_shapes(runs_df).collect()
    assert len({row.cluster_id for row in assignments}) == n_shapes
    assert [row.distance for row in assignments] == pytest.approx([0] * len(documents))
