"""Tests for streaming queries, restarting between micro-batches and replaying each batch once."""

from __future__ import annotations

from pathlib import Path
from random import Random

import pyarrow.parquet
import pytest
from pyspark.errors import StreamingQueryException

from tabletrace.recorders.archive import read_archive
from tabletrace.recorders.pairing import get_event_verdicts
from tabletrace.recorders.stored import SIDECAR_NAME
from tabletrace.sources.tables import local_table
from tabletrace.streaming import events, page_views, plans
from tabletrace.streaming.runner import read_table_stream, write_batch
from tests.support import (
    START,
    assert_rows,
    at,
    copy_plan,
    message,
    create_messages_df,
    plan,
    run,
    write_file,
)


def run_and_replay_last_batch(start_query, output_dir: Path) -> None:
    """Run a query, then delete its last commit and rerun it to simulate a crash before commit."""
    for attempt in range(2):
        start_query().awaitTermination()
        if attempt == 0:
            for commits_dir in output_dir.glob("_progress/*/commits"):
                last_commit = max(
                    commits_dir.glob("[0-9]*"), key=lambda path: int(path.name)
                )
                last_commit.unlink()
                last_commit.with_name(f".{last_commit.name}.crc").unlink()


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a helper that runs `start_query(stream_df, output_dir)` on one batch at a time.

    The helper returns the output directory.
    """

    def process_batches(table_name: str, start_query, *batches: list[tuple]) -> str:
        input_dir = tmp_path / "input"
        output_dir = tmp_path / "output"
        input_dir.mkdir(exist_ok=True)
        for rows in batches:
            path = input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
            pyarrow.parquet.write_table(
                local_table(spark, table_name, rows).toArrow(), path
            )
            run_and_replay_last_batch(
                lambda: start_query(
                    read_table_stream(spark, str(input_dir), table_name),
                    str(output_dir),
                ),
                output_dir,
            )
        return str(output_dir)

    return process_batches


def view(count: int | None, view_hour=START, arrived_at=START, code="en") -> tuple:
    return (code, "title", count, 2000, view_hour, arrived_at)


def test_archive_deduplicates_runs(spark, feed):
    early = run("early", None, at(days=-300))
    late = run("late", copy_plan("in", "out"))
    output_dir = feed(
        "plan_runs", plans.start_archive, [early, late, late], [early, run("new", "{")]
    )
    assert_rows(
        read_archive(spark, output_dir).select("plan_id"),
        [("early",), ("late",), ("new",)],
    )


def test_resolver_keeps_latest_run_per_dataset(spark, feed):
    first_batch = [
        run("a2", copy_plan("in", "a"), at(days=2)),
        run("b1", copy_plan("in", "b")),
    ]
    second_batch = [
        run("a1", copy_plan("in", "a", "y z")),
        run("b2", plan("b"), at(days=1)),
    ]
    output_dir = feed(
        "plan_runs",
        plans.start_resolver,
        first_batch,
        [*second_batch, run("c", "{"), run("d", None)],
    )
    assert_rows(
        plans.read_resolved(spark, output_dir), [("a", "a2", 0, "x", "x", "in")]
    )
    rejected_df = spark.read.parquet(f"{output_dir}/rejected").select(
        "plan_id", "plan_json"
    )
    assert_rows(rejected_df, [("c", "{"), ("d", None)])


def test_snapshot_is_not_overwritten_by_stale_plan(spark, feed):
    first_batch = [
        message(5, "plan", "p5", "{"),
        message(1, "plan", "q1", launch="other"),
    ]
    second_batch = [
        message(4, "plan", "p4"),
        message(2, "plan", "q2", plan("out/"), launch="other"),
    ]
    output_dir = feed(
        "recorder_messages", plans.start_snapshot, first_batch, second_batch
    )
    assert_rows(
        plans.read_snapshot(spark, output_dir).drop("plan_json"),
        [("app-7", 5, "p5", None), ("other", 2, "q2", "out/")],
    )


def test_index_counts_each_file_once(spark, tmp_path):
    input_dir = tmp_path / "stored"
    output_dir = tmp_path / "output"
    entry = {"lineage": plan("first")}
    input_files = {
        "runs/a.json": [entry, entry, {"lineage": plan("x", plan_id=None)}, 7],
        f"data/{'deep/' * 40}{SIDECAR_NAME}": {"executionPlan": plan("second")},
    }
    for name, content in input_files.items():
        write_file(input_dir / name, content)
        run_and_replay_last_batch(
            lambda: plans.start_folder_index(spark, str(input_dir), str(output_dir)),
            output_dir,
        )
    index_df = plans.read_file_index(spark, str(output_dir)).drop("first_seen")
    assert_rows(index_df, [("p", "first", f"file:{input_dir}/runs/a.json", 3, 2, True)])
    assert_rows(
        spark.read.parquet(f"{output_dir}/set_aside").select("entry_no"), [(2,), (3,)]
    )


def test_late_messages_update_earlier_verdicts(spark, feed):
    first_batch = [
        message(1, "plan", "a", "A"),
        message(3, "event", "a"),
        message(7, "event", "b", "E"),
    ]
    output_dir = feed("recorder_messages", events.start_pairing, first_batch)
    verdicts_df = events.read_verdicts(spark, output_dir).select(
        "seq", "verdict", "plan_seq"
    )
    assert_rows(verdicts_df, [(3, "paired", 1), (7, "no_pending_plan", None)])

    feed(
        "recorder_messages",
        events.start_pairing,
        [message(2, "plan", "b", "B"), first_batch[1]],
    )
    feed("recorder_messages", events.start_pairing, [message(9, "event", "b")])
    verdicts_df = events.read_verdicts(spark, output_dir).select(
        "seq", "verdict", "plan_seq"
    )
    assert_rows(
        verdicts_df,
        [(3, "plan_mismatch", 2), (7, "paired", 2), (9, "no_pending_plan", None)],
    )
    assert_rows(
        events.read_pairs(spark, output_dir).select("plan_json", "event_json"),
        [("B", "E")],
    )


def test_out_of_order_stream_pairing_matches_batch_pairing(spark, feed):
    rng = Random(8)
    rows = [
        message(
            seq, rng.choice(["plan", "event", "event"]), rng.choice("ab"), launch=launch
        )
        for launch in map(str, range(40))
        for seq in range(12)
    ]
    input_rows = rng.sample(rows, len(rows)) + rows[::7]
    batches = (input_rows[offset::3] for offset in range(3))
    output_dir = feed("recorder_messages", events.start_pairing, *batches)
    expected = get_event_verdicts(create_messages_df(spark, *rows)).collect()
    assert_rows(events.read_verdicts(spark, output_dir), map(tuple, expected))


def test_alerts_are_cleared_by_events_sent_within_timeout(spark, feed):
    plan_sent_at = at(minutes=-3)
    event_times = {
        "at_once": plan_sent_at,
        "last_moment": at(minutes=7),
        "too_late": at(minutes=7, microseconds=1),
        "too_early": at(minutes=-3, microseconds=-1),
        None: plan_sent_at,
    }
    sent_plans = [
        message(seq, "plan", plan_id, sent_at=plan_sent_at)
        for seq, plan_id in enumerate(event_times)
    ]
    sent_events = [
        message(9 + n, "event", plan_id, None, event_times[plan_id])
        for n, plan_id in enumerate(event_times)
    ]
    output_dir = feed("recorder_messages", events.start_alerts, sent_plans)
    assert events.read_alerts(spark, output_dir).count() == len(event_times)
    assert events.read_alerts(spark, output_dir, sent_before=plan_sent_at).count() == 0

    feed("recorder_messages", events.start_alerts, sent_events, sent_plans)
    alerts_df = events.read_alerts(spark, output_dir).select("plan_id")
    assert_rows(alerts_df, [("too_late",), ("too_early",), (None,)])


def test_enrichment_recovers_from_failure_between_writes(spark, feed, monkeypatch):
    domains_df = local_table(spark, "domain_codes", [("en", "English")])

    def start_query(views_df, output_dir):
        return page_views.start_enrichment(views_df, domains_df, output_dir)

    def fail_on_counts(df, path, batch_id):
        if path.endswith("counts"):
            raise OSError("stopped")
        write_batch(df, path, batch_id)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(page_views, "write_batch", fail_on_counts)
        feed("page_views", start_query, [view(11), view(11), view(10)])
    output_dir = feed("page_views", start_query, [view(12, code="xx")])
    enriched_df = page_views.read_enriched(spark, output_dir)
    assert_rows(
        enriched_df, [(11, "English", "en"), (11, "English", "en"), (12, None, None)]
    )
    assert_rows(
        spark.read.parquet(f"{output_dir}/counts").select("count"),
        [(11,), (11,), (12,)],
    )


def test_hourly_totals_lateness_threshold_is_inclusive(spark, feed):
    hour = at(days=8, hours=2)
    deadline = at(days=10, hours=2)
    first_batch = [
        view(1, hour, hour),
        view(None, deadline, deadline),
        view(4, None, deadline),
    ]
    second_batch = [
        view(8, hour, deadline),
        view(16, hour, at(days=10, hours=2, microseconds=1)),
        view(32, at(days=99), at(days=11)),
    ]
    output_dir = feed(
        "page_views", page_views.start_hourly_totals, first_batch, second_batch
    )
    totals_df = page_views.read_hourly_totals(spark, output_dir)
    assert_rows(totals_df, [(hour, "en", 2, 9, 4000), (deadline, "en", 1, None, 2000)])
    rejected_df = spark.read.parquet(f"{output_dir}/set_aside").select("count_views")
    assert_rows(rejected_df, [(4,), (16,), (32,)])


def test_hourly_totals_include_backfilled_rows_that_arrived_on_time(spark, feed):
    now, backfill_time = at(days=60), at(minutes=90)
    batches = (
        [view(1, now, now)],
        [view(2, now, now)],
        [view(4, backfill_time, backfill_time)],
    )
    output_dir = feed("page_views", page_views.start_hourly_totals, *batches)
    totals_df = page_views.read_hourly_totals(spark, output_dir)
    assert_rows(totals_df, [(now, "en", 2, 3, 4000), (at(hours=1), "en", 1, 4, 2000)])


def test_in_order_batch_scans_few_previous_batches(spark, tmp_path):
    message_log = events.MessageLog(spark, str(tmp_path))
    for batch_id in range(12):
        rows = message(2 * batch_id, "event", f"p{batch_id - 1}"), message(
            2 * batch_id + 1, "plan", f"p{batch_id}"
        )
        message_log.add(create_messages_df(spark, *rows), batch_id)
    affected_df = message_log.affected_by(11)
    assert len({Path(file).parent for file in affected_df.inputFiles()}) <= 4
    assert (22, "paired") in get_event_verdicts(affected_df).select(
        "seq", "verdict"
    ).collect()
