"""Test the recorders' output files and their behaviour on reruns."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from random import Random

import pytest

from tabletrace.recorders import (
    archive,
    pairing,
    report,
    run_log,
    sidecars,
    snapshot,
    stored,
)
from tabletrace.sources import text_files
from tabletrace.sources.tables import local_table
from tests.support import (
    START,
    assert_rows,
    at,
    copy_plan,
    read_sorted_lines,
    message,
    create_messages_df,
    run,
    create_runs_df,
    write_file,
)


def make_confirmed_write_rows(*targets: str) -> list[tuple]:
    rows = []
    for i, target in enumerate(targets):
        plan_id = f"p{i}"
        rows.append(
            message(2 * i, "plan", plan_id, copy_plan("in", target, plan_id=plan_id))
        )
        rows.append(message(2 * i + 1, "event", plan_id, {"planId": plan_id}))
    return rows


@pytest.mark.parametrize(
    "record", [archive.archive_runs, snapshot.write_snapshot, sidecars.write_sidecars]
)
@pytest.mark.parametrize("path", [None, " "])
def test_missing_path_raises_value_error(spark, record, path):
    with pytest.raises(ValueError, match="required"):
        record(create_runs_df(spark), path)


def test_archive_stores_full_plans_without_duplicates(spark, tmp_path):
    document = copy_plan("in", "out") | {
        "vendor": {"note": "line\nbreak", "size": 1.50}
    }
    valid_run = run(
        "p1",
        json.dumps(document, indent=2),
        datetime(2025, 3, 9, 2, 30, 7, 45_999),
        label=" ",
    )
    # The truncated document is synthetic test data.
    malformed_run = run("p2", '{"id": "p2",\n "oper', label="nightly")
    archive_dir = tmp_path / "archive"
    archive.archive_runs(
        create_runs_df(spark, valid_run, valid_run), str(archive_dir), "logs/"
    )
    archive.archive_runs(
        create_runs_df(spark, valid_run, malformed_run), str(archive_dir), "logs"
    )

    valid, malformed = sorted(
        map(json.loads, read_sorted_lines(archive_dir)), key=lambda r: r["planId"]
    )
    assert valid["lineage"] == document
    assert valid["application"] == valid["applicationId"] == "app-7"
    assert (valid["timestamp"], valid["runDate"]) == (
        "2025-03-09 02:30:07.045",
        "20250309",
    )
    assert valid["archiveKey"] == "logs/DailyLoad_app-7_2025_03_09_02_30_07_045.json"
    assert (malformed["lineage"], malformed["unreadableText"]) == (
        None,
        malformed_run[-1],
    )
    (loaded_run,) = archive.read_archive(
        spark, str(archive_dir), ["20250309"]
    ).collect()
    assert json.loads(loaded_run.plan_json) == document


def test_pruning_removes_only_expired_runs(spark, tmp_path):
    runs_df = create_runs_df(
        spark,
        run("alone", copy_plan("in", "a"), at(days=-50)),
        run("replaced", copy_plan("in", "b"), at(days=-40)),
        run("standing", copy_plan("in", "b/"), at(days=-40)),
        run("unreadable", None, at(days=-30, microseconds=-1)),
        run("on_cutoff", None, at(days=-30)),
        run("newest", copy_plan("in", "a"), START),
    )
    archive_dir = tmp_path / "archive"
    archive.archive_runs(runs_df, str(archive_dir))
    retained = {"standing": "current", "on_cutoff": "recent", "newest": "recent"}
    retained_lines = [
        line
        for line in read_sorted_lines(archive_dir)
        if json.loads(line)["planId"] in retained
    ]

    for expired in (["alone", "replaced", "unreadable"], []):
        status_df = archive.prune_archive(
            spark, str(archive_dir), timedelta(days=30)
        ).drop("dataset")
        assert dict(status_df.collect()) == retained | dict.fromkeys(expired, "expired")
        assert [
            line for line in read_sorted_lines(archive_dir) if line
        ] == retained_lines
    assert archive.read_archive(spark, str(archive_dir)).count() == len(retained)


def test_snapshot_is_overwritten(spark, tmp_path):
    path = str(tmp_path / "snapshot")
    snapshot.write_snapshot(
        create_messages_df(spark, message(1, "plan", "old", launch="gone")), path
    )
    new_messages = [
        message(1, "plan", "p1", "{}"),
        message(2, "plan", None, " {\n"),
        message(3, "event", "x"),
    ]
    snapshot.write_snapshot(create_messages_df(spark, *new_messages), path)
    assert_rows(snapshot.read_snapshot(spark, path), [("app-7", 2, None, " {\n")])


@pytest.mark.usefixtures("as_if_large")
def test_pairing_matches_sequential_reference(spark):
    rng = Random(4)
    rows, expected, pending = [], [], {}
    for seq in range(600):
        app_id = rng.choice(["hot"] * 8 + ["a", "z"])
        kind = (
            "event"
            if 100 < seq < 500
            else rng.choice(["plan", "event", "event", "ping"])
        )
        plan_id = rng.choice(["p1", "p2", None])
        rows += [message(seq, kind, plan_id, launch=app_id)] * rng.randint(1, 2)
        if kind == "plan":
            pending[app_id] = (seq, plan_id)
        elif kind == "event" and app_id not in pending:
            expected.append((app_id, seq, plan_id, "no_pending_plan", None))
        elif kind == "event" and plan_id and plan_id == pending[app_id][1]:
            expected.append((app_id, seq, plan_id, "paired", pending.pop(app_id)[0]))
        elif kind == "event":
            expected.append((app_id, seq, plan_id, "plan_mismatch", pending[app_id][0]))
    assert_rows(pairing.get_event_verdicts(create_messages_df(spark, *rows)), expected)


def test_pairs_are_written_with_plan_and_event_payloads(spark, tmp_path):
    rows = [
        message(1, "plan", "p", "P"),
        message(2, "event", "q", "Q"),
        message(3, "event", "p", "E"),
    ]
    pairs_path = str(tmp_path / "pairs")
    rejects_path = str(tmp_path / "rejects")
    pairing.write_pairs_and_rejects(
        create_messages_df(spark, *rows, *rows), pairs_path, rejects_path
    )
    assert_rows(
        spark.read.parquet(pairs_path).select("seq", "plan_json", "event_json"),
        [(3, "P", "E")],
    )
    assert_rows(
        spark.read.parquet(rejects_path).select("verdict", "event_json"),
        [("plan_mismatch", "Q")],
    )


def test_sidecar_is_written_to_dataset_dir_and_ignored_by_data_reads(spark, tmp_path):
    dataset_dir = tmp_path / "my lake" / "sales"
    write_file(dataset_dir / "part-0.csv", "1\n")
    for targets in ([str(dataset_dir)], ["elsewhere", f"{dataset_dir}/"]):
        sidecars.write_sidecars(
            create_messages_df(spark, *make_confirmed_write_rows(*targets)),
            str(dataset_dir.parent),
        )
    assert json.loads((dataset_dir / stored.SIDECAR_NAME).read_text()) == {
        "executionPlan": copy_plan("in", f"{dataset_dir}/", plan_id="p1"),
        "executionEvent": {"planId": "p1"},
    }
    assert_rows(spark.read.csv(str(dataset_dir)), [("1",)])
    entries_df = stored.parse_stored_entries(
        stored.read_stored_files(spark, str(tmp_path))
    )
    assert_rows(
        entries_df.where("shape = 'sidecar'").select("plan_id"), [("p0",), ("p1",)]
    )


def test_sidecar_paths_stay_under_root_and_do_not_collide(spark, tmp_path):
    accepted = [
        "s3://a/b",
        "hdfs:///a/b",
        "/a/b",
        "a/b",
        "a//b",
        "a/./b",
        "s3@a/b",
        "C:\\a",
        "",
        "é" * 200,
    ]
    rejected = ["../up", "s3://a/../../b", "a/.."]
    rows = [
        *make_confirmed_write_rows(*accepted, *rejected),
        message(99, "event", "unknown"),
    ]
    root = tmp_path / "deep" / "root"
    sidecars.write_sidecars(create_messages_df(spark, *rows), str(root))
    sidecar_paths = list(tmp_path.rglob("lineage.json"))
    assert len(sidecar_paths) == len(accepted)
    assert all(path.is_relative_to(root) for path in sidecar_paths)
    reasons_df = spark.read.parquet(str(root / "_rejected/events")).select("reason")
    assert_rows(
        reasons_df, [("refused_path",)] * len(rejected) + [("no_pending_plan",)]
    )


@pytest.mark.parametrize("payload", [None, '{"planId": "p'])
def test_sidecar_is_valid_json_when_event_is_null_or_malformed(
    spark, tmp_path, payload
):
    rows = [
        message(1, "plan", "p", copy_plan("in", "out")),
        message(2, "event", "p", payload),
    ]
    sidecars.write_sidecars(create_messages_df(spark, *rows), str(tmp_path))
    (path,) = tmp_path.rglob("lineage.json")
    assert json.loads(path.read_text())["executionEvent"] == payload


def test_report_job_reads_archive_snapshot_and_sidecar_formats(spark, tmp_path):
    input_dir = tmp_path / "stored"
    output_dir = tmp_path / "report"
    entry = {"lineage": copy_plan("a, b", "out", 'größe"', plan_id="p1")}
    write_file(
        input_dir / "runs/a.json", json.dumps([entry, entry, {"lineage": {}}], indent=2)
    )
    write_file(input_dir / "latest.json", copy_plan(" in ", "out", plan_id=None))
    write_file(
        input_dir / "x/y" / stored.SIDECAR_NAME,
        {"executionPlan": copy_plan("in", "x/y")},
    )
    # The truncated file is synthetic test data.
    write_file(input_dir / "runs/cut +1%.json", '[{"lineage": {')
    for _ in range(2):
        report.run_report_job(spark, str(input_dir), str(output_dir))
    assert read_sorted_lines(output_dir) == [
        "-1,x, in ,x,out",
        "p,x,in,x,x/y",
        r'p1,"größe\"","a, b","größe\"",out',
    ]
    assert_rows(
        spark.read.parquet(str(output_dir / "_rejected/entries")),
        [
            (f"file:{input_dir}/runs/a.json", 2, '{"lineage":{}}'),
            (f"file:{input_dir}/runs/cut +1%.json", 0, '[{"lineage": {'),
        ],
    )


def test_recorder_output_round_trip(spark, tmp_path):
    runs = [
        run(plan_id, copy_plan("in", "out", plan_id=plan_id)) for plan_id in ("a", "b")
    ]
    messages_df = create_messages_df(
        spark, *make_confirmed_write_rows(str(tmp_path / "sales"))
    )
    write_file(tmp_path / "sales/part-0.json", {"price": 1})
    archive.archive_runs(create_runs_df(spark, *runs), str(tmp_path / "archive"))
    snapshot.write_snapshot(messages_df, str(tmp_path / "snapshot"))
    sidecars.write_sidecars(messages_df, str(tmp_path))
    entries_df = stored.parse_stored_entries(
        stored.read_stored_files(spark, str(tmp_path))
    )
    assert_rows(
        entries_df.select("shape", "plan_id", "run_ts"),
        [
            ("archive", "a", START),
            ("archive", "b", START),
            ("snapshot", "p0", None),
            ("sidecar", "p0", None),
            ("rejected", None, None),
        ],
    )


@pytest.mark.usefixtures("as_if_large")
def test_append_does_not_modify_existing_log_files(spark, tmp_path):
    document = copy_plan("in", "out") | {"vendor": [1, None]}
    files_df = local_table(
        spark, "lineage_files", [("a", START, json.dumps([{"lineage": document}] * 2))]
    )
    log_dir = tmp_path / "log"
    run_log.append_stored_files(files_df, str(log_dir))
    original_contents = {part: part.read_bytes() for part in log_dir.glob("part-*")}
    rows = [run("b", document), run("b", document), run("a", document), run("c", None)]
    run_log.append_runs(create_runs_df(spark, *rows), str(log_dir))

    assert original_contents == {part: part.read_bytes() for part in original_contents}
    entries = sorted(run_log.read_log(spark, str(log_dir)).collect())
    assert [(entry.log_pos, entry.plan_id) for entry in entries] == list(
        enumerate("ppabb", start=1)
    )
    assert all(json.loads(entry.plan_json) == document for entry in entries)


def test_compaction_preserves_full_plans_and_partitions_by_date(spark, tmp_path):
    document = copy_plan("in", "out") | {"vendor": "x"}
    timestamps = ["2025-01-02 03:04:05.45", "2025-01-02 03:04:05.045", None]
    text = json.dumps([{"lineage": document, "timestamp": ts} for ts in timestamps])
    files_df = local_table(
        spark, "lineage_files", [("b", START, text), ("a", at(days=1), text)]
    )
    for _ in range(2):
        result_df = run_log.compact_archive(files_df, str(tmp_path / "table"))
    assert_rows(
        result_df.select("run_date", "file_path", "n_copies"),
        [("20250102", "a", 4), (None, "a", 2)],
    )
    (compacted_row,) = spark.read.parquet(
        str(tmp_path / "table/run_date=20250102")
    ).collect()
    assert json.loads(compacted_row.plan_json) == document


def test_reads_all_files_regardless_of_name_or_depth(spark, tmp_path):
    names = [
        "part-loader_1.json",
        "_nightly_1.json",
        ".hidden.json",
        "a/" * 40 + "_meta/l.json",
    ]
    for name in names:
        write_file(tmp_path / name, [{"lineage": copy_plan("in", "out")}])
    # The truncated file and the large data files are synthetic test data.
    invalid_files = {
        "part-cut.json": '[{"lineage": {',
        "a.csv": "1,2\n" * 10**6,
        "b.json": '{"x":1}\n' * 10**6,
    }
    for name, text in invalid_files.items():
        write_file(tmp_path / name, text)
    entries_df = stored.parse_stored_entries(
        stored.read_stored_files(spark, str(tmp_path))
    )
    assert_rows(
        entries_df.selectExpr(
            f"replace(file_path, 'file:{tmp_path}/')", "shape", "rejected_text"
        ),
        [(name, "archive", None) for name in names]
        + [("part-cut.json", "rejected", invalid_files["part-cut.json"])]
        + [("a.csv", "rejected", None), ("b.json", "rejected", None)],
    )


def test_large_directory_tree_is_listed_in_multiple_passes(
    spark, tmp_path, monkeypatch
):
    paths = [f"/{a}/{b}/{c}.json" for a in "xyz" for b in "xyz" for c in "xy"]
    for path in paths:
        write_file(tmp_path / path[1:], "")
    monkeypatch.setattr(text_files, "_ENTRIES_PER_TASK", 3)
    assert_rows(
        text_files.list_files(spark, str(tmp_path)).select("relative_path"), zip(paths)
    )


def test_file_deleted_after_listing_is_rejected(spark, tmp_path):
    listing_df = spark.createDataFrame(
        [("/gone.json", 5, 0)], text_files.LISTING_SCHEMA
    )
    entries_df = stored.parse_stored_entries(
        stored.read_listed_files(listing_df, str(tmp_path))
    )
    assert_rows(
        stored.get_rejected_entries(entries_df),
        [(f"file:{tmp_path}/gone.json", 0, None)],
    )


def test_sidecar_with_conflicting_path_is_rejected(spark, tmp_path):
    write_file(tmp_path / "file", "")
    write_file(tmp_path / "folder" / stored.SIDECAR_NAME / "x", "")
    conflicting = [
        f"{tmp_path}/{name}" for name in (f"a/{stored.SIDECAR_NAME}", "file", "folder")
    ]
    accepted = [f"{tmp_path}/a", "outside", f"outside/{stored.SIDECAR_NAME}"]
    messages_df = create_messages_df(
        spark, *make_confirmed_write_rows(*conflicting, *accepted)
    )
    written_df = sidecars.write_sidecars(messages_df, str(tmp_path)).select(
        "sidecar_path"
    )
    assert_rows(
        written_df, [(f"{dataset}/{stored.SIDECAR_NAME}",) for dataset in accepted]
    )
    rejected_df = spark.read.parquet(str(tmp_path / "_rejected/events")).select(
        "dataset", "reason"
    )
    assert_rows(rejected_df, [(dataset, "clashing_path") for dataset in conflicting])
