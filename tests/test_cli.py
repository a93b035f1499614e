"""End-to-end tests that chain CLI commands as a user would."""

from __future__ import annotations

import pytest

from tabletrace.cli import build_parser
from tabletrace.jobs.queries import left_join
from tabletrace.recorders.archive import read_archive
from tabletrace.recorders.snapshot import read_snapshot
from tabletrace.recorders.stored import SIDECAR_NAME
from tabletrace.sources.tables import load_runs
from tabletrace.streaming.page_views import read_enriched
from tabletrace.streaming.plans import read_file_index
from tests.support import assert_rows, command, read_sorted_lines, settings, write_file


def test_end_to_end_from_tracked_job_to_reports(spark, tmp_path):
    tables_dir = tmp_path / "tables"
    lake_dir = tmp_path / "lake"
    source = write_file(tmp_path / "in.csv", "x\n1\n")
    tracking_conf = {
        "spark.tabletrace.recorders": "tables",
        "spark.tabletrace.tables.path": str(tables_dir),
    }
    with settings(spark, tracking_conf):
        command(spark, "copy", source, lake_dir / "copy")
        command(spark, "stream", "archive", tables_dir, lake_dir / "archive")
        command(spark, "copy", source, lake_dir / "copy")
    command(spark, "archive", tables_dir, lake_dir / "archive")
    assert read_archive(spark, str(lake_dir / "archive")).count() == 2

    command(spark, "prune", lake_dir / "archive", "--days", 0)
    command(spark, "snapshot", tables_dir, lake_dir / "snapshot")
    command(spark, "sidecars", tables_dir, lake_dir)
    (latest,) = read_snapshot(spark, str(lake_dir / "snapshot")).collect()
    assert latest.plan_id in (lake_dir / "copy" / SIDECAR_NAME).read_text()

    command(spark, "compact", lake_dir, tmp_path / "compact")
    compacted_df = spark.read.parquet(str(tmp_path / "compact"))
    assert_rows(compacted_df.select("plan_id"), [(latest.plan_id,)])
    command(spark, "report", lake_dir, tmp_path / "report")
    assert read_sorted_lines(tmp_path / "report") == [
        f"{latest.plan_id},x,file:{source},x,file:{lake_dir}/copy"
    ]
    command(spark, "stream", "file-index", lake_dir, tmp_path / "index")
    index_df = read_file_index(spark, str(tmp_path / "index"))
    assert_rows(
        index_df.select("plan_id", "n_files", "has_event"), [(latest.plan_id, 3, True)]
    )

    command(
        spark, "query", "dataset_catalog", tables_dir, "--output", tmp_path / "catalog"
    )
    roles_df = spark.read.parquet(str(tmp_path / "catalog")).select("dataset_role")
    assert_rows(roles_df, [("source",), ("terminal",)])


def test_stream_accepts_single_file_table(spark, data_dir, tmp_path):
    command(spark, "stream", "page-views", data_dir, tmp_path)
    assert (
        read_enriched(spark, str(tmp_path)).count()
        == left_join(spark, data_dir).count()
    )


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["query", "--help"])
    assert "downstream_impact: All datasets that" in capsys.readouterr().out


def test_query_applies_and_validates_parameters(spark, data_dir, tmp_path):
    arguments = (
        "query",
        "run_duration_model",
        data_dir,
        "--output",
        tmp_path / "out",
        "--set",
    )
    command(spark, *arguments, "first_scored_day=2025-03-28")
    scored_df = spark.read.parquet(str(tmp_path / "out")).join(
        load_runs(spark, data_dir), "plan_id"
    )
    assert scored_df.selectExpr("string(date(min(ts)))").first()[0] == "2025-03-28"
    with pytest.raises(ValueError, match="first_scored_day"):
        command(spark, *arguments, "day=2025-03-28")
