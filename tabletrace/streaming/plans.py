"""Streaming jobs for recorded plans: run archive, current lineage, snapshots and file index."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tabletrace.history.current import CurrentLineage
from tabletrace.history.runs import RUN_ORDER
from tabletrace.operators.columns import grouped, last_per_key
from tabletrace.operators.parallelism import repartition_fixed
from tabletrace.plans.direct import with_lineage
from tabletrace.plans.documents import output_source_sql, parse_plans
from tabletrace.recorders.archive import archive_runs
from tabletrace.recorders.snapshot import SNAPSHOT_SCHEMA, get_latest_plans
from tabletrace.recorders.stored import read_listed_files, parse_stored_entries
from tabletrace.scratch import cached, reliable_checkpoint
from tabletrace.sources.layered import LayeredTable
from tabletrace.sources.text_files import LISTING_SCHEMA, list_files
from tabletrace.streaming.runner import start, create_tick_stream, write_batch

_INDEX_SCHEMA = """
    plan_id STRING,
    first_entry STRUCT<modified_at: TIMESTAMP_NTZ, file_path: STRING, entry_no: INT,
                       target_dataset: STRING>,
    n_entries BIGINT, n_files BIGINT, has_event BOOLEAN"""


def start_archive(
    runs: DataFrame,
    folder: str,
    key_folder: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the run archive in `folder`.

    Runs are deduplicated against the archive itself, so duplicates are detected however late they
    arrive, without unbounded streaming state.
    """
    return start(
        runs, lambda df, _: archive_runs(df, folder, key_folder), folder, interval
    )


def start_resolver(
    runs: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the resolved lineage of each dataset's latest run in `<folder>/lineage`.

    Unparseable documents are written to `<folder>/rejected`.
    """
    table = CurrentLineage(runs.sparkSession, f"{folder}/lineage")
    rejects_path = f"{folder}/rejected"

    def resolve_lineage(batch_df: DataFrame, batch_id: int) -> None:
        parsed = parse_plans(batch_df).selectExpr(
            "plan_id",
            "ts",
            "plan_json",
            "dataset",
            "IF(dataset IS NULL, plan_id, NULL) AS reject_id",
        )
        # Each reject has its own key, so one pass keeps all rejects and each dataset's latest run.
        latest = reliable_checkpoint(
            last_per_key(parsed, ["dataset", "reject_id"], RUN_ORDER)
        )
        columns = ("plan_id", "ts", "plan_json")
        write_batch(
            latest.where("dataset IS NULL").select(*columns), rejects_path, batch_id
        )
        table.merge(
            with_lineage(
                repartition_fixed(latest.where("dataset IS NOT NULL").select(*columns))
            )
        )

    return start(runs, resolve_lineage, folder, interval)


def read_resolved(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current lineage written by `start_resolver`.

    Returns `(dataset, plan_id, pos, target_column, source_column, source_dataset)`.
    """
    return CurrentLineage(spark, f"{folder}/lineage").read().drop("ts")


def start_snapshot(
    messages: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each application's latest full plan into `<folder>/snapshot`."""
    table = _snapshot_table(messages.sparkSession, folder)

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        target_sql = f"{output_source_sql('plan_json')} AS target_dataset"
        table.add(get_latest_plans(batch_df).selectExpr("*", target_sql), batch_id)

    return start(messages.where("kind = 'plan'"), upsert, folder, interval)


def read_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Read the snapshot as `(application_id, seq, plan_id, plan_json, target_dataset)`."""
    return _snapshot_table(spark, folder).read()


def start_file_index(
    files: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Index a stream of files in `<folder>/index`, tracking each plan's first file and counts.

    Entries that are unparseable or have no plan id are quarantined in `<folder>/set_aside`.
    """
    return start(files, partial(_index_files, folder), folder, interval)


def start_folder_index(
    spark: SparkSession, source: str, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Like `start_file_index`, but recursively poll the directory `source` for new files.

    Spark's file source skips names that start with `_` or `.`, which includes sidecar files. Each
    batch therefore lists the tree and records new files in `<folder>/taken` before reading them.
    """
    file_log = LayeredTable(
        spark, f"{folder}/taken", f"{LISTING_SCHEMA}, batch_id BIGINT", lambda df: df
    )

    def ingest_new_files(_: DataFrame, batch_id: int) -> None:
        new_files = list_files(spark, source).join(
            file_log.read(), "relative_path", "left_anti"
        )
        file_log.add(new_files.selectExpr("*", f"{batch_id}L AS batch_id"), batch_id)
        batch_files = file_log.read().where(f"batch_id = {batch_id}")
        _index_files(folder, read_listed_files(batch_files, source), batch_id)

    return start(create_tick_stream(spark), ingest_new_files, folder, interval)


def read_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the file index, with one row per plan.

    Returns `(plan_id, target_dataset, first_file, first_seen, n_entries, n_files, has_event)`.
    """
    index_df = _index_table(spark, folder).read()
    return index_df.selectExpr(
        "plan_id",
        "first_entry.target_dataset",
        "first_entry.file_path AS first_file",
        "first_entry.modified_at AS first_seen",
        "n_entries",
        "n_files",
        "has_event",
    )


def _index_files(folder: str, files: DataFrame, batch_id: int) -> None:
    entries = parse_stored_entries(files).selectExpr(
        "plan_id",
        "shape",
        "modified_at",
        "file_path",
        "entry_no",
        "target_dataset",
        "IF(plan_id IS NULL, coalesce(rejected_text, plan_json), NULL) AS entry_text",
    )
    with cached(entries):
        write_batch(entries.where("plan_id IS NULL"), f"{folder}/set_aside", batch_id)
        plan_stats = grouped(
            entries.where("plan_id IS NOT NULL"),
            ["plan_id"],
            first_entry="min(struct(modified_at, file_path, entry_no, target_dataset))",
            n_entries="count(1)",
            n_files="count(DISTINCT file_path)",
            has_event="bool_or(shape = 'sidecar')",
        )
        _index_table(files.sparkSession, folder).add(plan_stats, batch_id)


def _snapshot_table(spark: SparkSession, folder: str) -> LayeredTable:
    schema = f"{SNAPSHOT_SCHEMA}, target_dataset STRING"
    dedupe = partial(last_per_key, keys=["application_id"], order=["seq"])
    return LayeredTable(spark, f"{folder}/snapshot", schema, dedupe)


def _index_table(spark: SparkSession, folder: str) -> LayeredTable:
    aggregate = partial(
        grouped,
        keys=["plan_id"],
        first_entry="min(first_entry)",
        n_entries="sum(n_entries)",
        n_files="sum(n_files)",
        has_event="bool_or(has_event)",
    )
    return LayeredTable(spark, f"{folder}/index", _INDEX_SCHEMA, aggregate)
