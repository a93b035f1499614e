"""Tests for job lineage tracking through the Python API and the CLI."""

from __future__ import annotations

import json

import pytest

from tabletrace.history.current import column_formulas
from tabletrace.monitoring.summaries import build_write_audit
from tabletrace.plans.usage import condition_lineage
from tabletrace.recorders.archive import read_archive
from tabletrace.recorders.snapshot import read_snapshot
from tabletrace.recorders.stored import (
    SIDECAR_NAME,
    read_stored_files,
    parse_stored_entries,
)
from tabletrace.sources.csv_files import write_csv
from tabletrace.sources.tables import load_runs, load_table
from tabletrace.tracking.settings import create_tracker_from_config, table_recorder
from tabletrace.tracking.tracker import Tracker
from tests.support import assert_rows, command, read_sorted_lines, settings, write_file
from tests.test_jobs import DEPARTMENTS_CSV, DOMAINS_CSV, EMPLOYEES_CSV, VIEWS_CSV


def configure_table_recording(spark, lineage_dir):
    config = {
        "spark.tabletrace.recorders": "tables",
        "spark.tabletrace.tables.path": str(lineage_dir),
    }
    return settings(spark, config)


def load_write_audit(spark, lineage_dir):
    return build_write_audit(
        load_runs(spark, lineage_dir),
        load_table(spark, lineage_dir, "recorder_messages"),
    )


def test_salary_job_records_lineage(spark, tmp_path):
    inputs = write_file(tmp_path / "e.csv", EMPLOYEES_CSV), write_file(
        tmp_path / "d.csv", DEPARTMENTS_CSV
    )
    with configure_table_recording(spark, tmp_path):
        command(spark, "salary-totals", *inputs, tmp_path / "totals")

    columns = (
        "target_column",
        "lower(source_column)",
        "source_dataset",
        "failed",
        "rows_written",
    )
    assert_rows(
        load_write_audit(spark, str(tmp_path)).selectExpr(*columns),
        [
            ("dept_name", "dept_name", f"file:{inputs[1]}", False, 5),
            ("total_sal", "salary", f"file:{inputs[0]}", False, 5),
        ],
    )
    runs_df = load_runs(spark, str(tmp_path))
    assert_rows(
        column_formulas(runs_df).select("formula"), [("dept_name",), ("sum(Salary)",)]
    )
    assert_rows(
        condition_lineage(runs_df).select("used_for", "source_column"),
        [("join", "Dept_Id"), ("join", "dept_id"), ("group", "dept_name")],
    )


def test_all_recorders_receive_both_page_view_job_writes(spark, tmp_path, capsys):
    inputs = write_file(tmp_path / "v.csv", VIEWS_CSV), write_file(
        tmp_path / "d.csv", DOMAINS_CSV
    )
    config = {
        "recorders": "archive, snapshot, sidecar, report, console",
        "application": "nightly",
        "sidecar.path": tmp_path,
        **{
            f"{name}.path": tmp_path / name
            for name in ("archive", "snapshot", "report")
        },
    }
    with settings(
        spark, {f"spark.tabletrace.{key}": str(value) for key, value in config.items()}
    ):
        command(
            spark, "page-views", *inputs, tmp_path / "enriched", tmp_path / "counts"
        )

    assert read_sorted_lines(tmp_path / "counts") == ["11", "20", "30"]
    archived_df = read_archive(spark, str(tmp_path / "archive")).select(
        "application", "dataset"
    )
    assert_rows(
        archived_df,
        [("nightly", f"file:{tmp_path}/{name}") for name in ("enriched", "counts")],
    )
    sidecar = json.loads((tmp_path / "counts" / SIDECAR_NAME).read_text())
    assert sidecar["executionEvent"]["extra"]["writeMetrics"] == {"numOutputRows": 3}
    (latest,) = read_snapshot(spark, str(tmp_path / "snapshot")).collect()
    assert json.loads(latest.plan_json) == sidecar["executionPlan"]
    report = read_sorted_lines(tmp_path / "report")
    assert f"count_views,file:{inputs[0]},count,file:{tmp_path}/counts" in report
    assert sorted(capsys.readouterr().out.splitlines()) == report


def test_write_failure_is_recorded_and_reraised(spark, tmp_path):
    def failing_writer(_df, _path):
        raise OSError("disk full")

    with pytest.raises(OSError), Tracker(
        spark, [table_recorder(str(tmp_path))]
    ) as tracker:
        tracker.tracked(failing_writer)(spark.range(3), str(tmp_path / "out"))
    assert_rows(
        load_write_audit(spark, str(tmp_path)).select("target_column", "failed"),
        [("id", True)],
    )


def test_recorder_error_fails_job_only_if_required(spark, tmp_path):
    def failing_recorder(_runs_df, _messages_df):
        raise OSError("archive unreachable")

    def run_job(required: bool) -> None:
        with Tracker(spark, [failing_recorder], required=required) as tracker:
            tracker.tracked(write_csv)(spark.range(3), str(tmp_path / "out"))

    run_job(required=False)
    with pytest.raises(OSError, match="unreachable"):
        run_job(required=True)


@pytest.mark.parametrize(
    ("recorders", "complaint"), [("archive", "archive.path"), ("tape", "tape")]
)
def test_invalid_recorder_config_is_rejected(spark, recorders, complaint):
    with settings(spark, {"spark.tabletrace.recorders": recorders}):
        with pytest.raises(ValueError, match=complaint):
            create_tracker_from_config(spark)


def test_write_is_recorded_immediately_and_retried_only_for_failed_recorders(
    spark, tmp_path
):
    run_counts = {"steady": [], "flaky": []}

    def healthy_recorder(runs_df, _messages_df):
        run_counts["steady"].append(runs_df.count())

    def flaky_recorder(runs_df, _messages_df):
        run_counts["flaky"].append(runs_df.count())
        if len(run_counts["flaky"]) == 1:
            raise OSError("unreachable")

    with Tracker(spark, [flaky_recorder, healthy_recorder], required=False) as tracker:
        tracker.tracked(write_csv)(spark.range(3), str(tmp_path / "first"))
        assert run_counts["steady"] == [1]
        tracker.tracked(write_csv)(spark.range(3), str(tmp_path / "second"))
    assert run_counts == {"steady": [1, 1], "flaky": [1, 2]}


def test_sidecar_with_custom_name_is_read_back(spark, tmp_path):
    config = {
        "recorders": "sidecar",
        "sidecar.path": str(tmp_path),
        "sidecar.name": "_meta/l.json",
    }
    create_tracker_from_config(spark, config).tracked(write_csv)(
        spark.range(3), str(tmp_path / "out")
    )
    entries_df = parse_stored_entries(read_stored_files(spark, str(tmp_path))).where(
        "shape = 'sidecar'"
    )
    assert_rows(
        entries_df.select("file_path"), [(f"file:{tmp_path}/out/_meta/l.json",)]
    )


def test_sql_is_traced_through_windows_generators_rollups_and_subqueries(
    spark, tmp_path
):
    spark.sql("SELECT 1 AS a, 2 AS b, 3 AS c, 4 AS d, 5 AS e").write.parquet(
        str(tmp_path / "t")
    )
    query = """
        WITH named AS (SELECT a AS k, sum(b) AS s FROM t GROUP BY ROLLUP (a))
        SELECT one.k AS rolled, two.s AS summed, sum(c) OVER (PARTITION BY d) AS windowed,
               (SELECT max(e) FROM t) AS scalar, t.d IN (SELECT a FROM t) AS listed, beside, piece
        FROM named one JOIN named two ON one.k = two.k JOIN t ON t.a = one.k,
             LATERAL (SELECT t.e + 1 AS beside) LATERAL VIEW explode(array(t.b, t.c)) AS piece"""
    script = write_file(tmp_path / "mixed.sql", query)
    with configure_table_recording(spark, tmp_path):
        command(spark, "sql", tmp_path / "out", script, "--table", f"t={tmp_path}/t")
    expected_sources = dict(
        rolled="a",
        summed="b",
        windowed="c",
        scalar="e",
        listed="ad",
        beside="e",
        piece="bc",
    )
    assert_rows(
        load_write_audit(spark, str(tmp_path)).select(
            "target_column", "source_column", "source_dataset"
        ),
        [
            (target_column, source_column, f"file:{tmp_path}/t")
            for target_column, source_columns in expected_sources.items()
            for source_column in source_columns
        ],
    )
    assert spark.read.parquet(str(tmp_path / "out/mixed")).count() == 2


def test_map_in_pandas_column_is_marked_untraced_and_keeps_all_possible_sources(
    spark, tmp_path
):
    df = spark.range(3).mapInPandas(lambda batches: batches, "id BIGINT")
    Tracker(spark, [table_recorder(str(tmp_path))]).tracked(write_csv)(
        df, str(tmp_path / "out")
    )
    runs_df = load_runs(spark, str(tmp_path))
    assert_rows(column_formulas(runs_df).select("formula"), [("untraced(id)",)])
    assert len(json.loads(runs_df.first().plan_json)["untracedAttributes"]) == 1
