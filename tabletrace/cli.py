"""The command line: run a job, a recorder, a stream or an analysis."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tabletrace.catalogue import QUERIES
from tabletrace.jobs.csv_intake import run_copy_job
from tabletrace.jobs.page_views import run_page_view_job
from tabletrace.jobs.reconciliation import Outputs, reconcile_feeds
from tabletrace.jobs.salaries import read_departments, run_salary_job
from tabletrace.recorders.archive import archive_runs, prune_archive
from tabletrace.recorders.report import run_report_job
from tabletrace.recorders.run_log import compact_archive
from tabletrace.recorders.sidecars import write_sidecars
from tabletrace.recorders.snapshot import write_snapshot
from tabletrace.recorders.stored import SIDECAR_NAME, read_stored_files
from tabletrace.session import build_session
from tabletrace.sources.csv_files import read_lookup, write_csv
from tabletrace.sources.feeds import Feed
from tabletrace.sources.tables import load_runs, load_table
from tabletrace.streaming import events, page_views, plans
from tabletrace.streaming.runner import read_table_stream
from tabletrace.tracking.scripts import SqlWrite, run_sql_script
from tabletrace.tracking.settings import create_tracker_from_config

# Streams with a single input table: name -> (table, function that starts the stream).
_TABLE_STREAMS = {
    "archive": ("plan_runs", plans.start_archive),
    "lineage": ("plan_runs", plans.start_resolver),
    "snapshot": ("recorder_messages", plans.start_snapshot),
    "pairing": ("recorder_messages", events.start_pairing),
    "alerts": ("recorder_messages", events.start_alerts),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = build_parser().parse_args(argv)
    spark = build_session(
        f"tabletrace {options.command}", options.master, dict(options.conf)
    )
    options.run(spark, options)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets a `run(spark, options)` handler."""
    parser = argparse.ArgumentParser(prog="tabletrace", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    parser.add_argument(
        "--conf", action="append", default=[], type=_setting, metavar="KEY=VALUE"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *path_args: str, **kwargs: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
            **kwargs,
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    for job_parser in (
        add_command(
            "salary-totals", _salary_totals, "employees", "departments", "output"
        ),
        add_command(
            "page-views", _page_views, "views", "domains", "enriched", "counts"
        ),
        add_command("report", _report, "folder", "report"),
    ):
        job_parser.add_argument(
            "--rejects", help="by default, the folder _rejected in the output"
        )
    add_command(
        "reconcile",
        _reconcile,
        "employees",
        "departments",
        "views",
        "domains",
        "output",
    )
    add_command("copy", _copy, "input", "output")
    sql_parser = add_command("sql", _sql, "output")
    sql_parser.add_argument(
        "files", nargs="+", type=Path, help="one query each, run in this order"
    )
    sql_parser.add_argument(
        "--table", action="append", default=[], type=_setting, metavar="NAME=PATH"
    )
    add_command("archive", _archive, "data_dir", "folder")
    add_command("prune", _prune, "folder").add_argument(
        "--days", type=int, required=True
    )
    add_command("compact", _compact, "folder", "table")
    add_command("snapshot", _snapshot, "data_dir", "path")
    add_command("sidecars", _sidecars, "data_dir", "root").add_argument(
        "--name", default=SIDECAR_NAME
    )

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument(
        "job", choices=[*_TABLE_STREAMS, "page-views", "hourly-views", "file-index"]
    )
    stream_parser.add_argument(
        "input", help="the folder of tables; for file-index, that of stored files"
    )
    stream_parser.add_argument("output")
    stream_parser.add_argument(
        "--interval", help="such as '1 minute'; by default, stop when caught up"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="for the jobs that read tables"
    )

    query_help = (
        f"  {name}: {inspect.getdoc(query)}" for name, query in QUERIES.items()
    )
    query_parser = add_command(
        "query", _query, epilog="\n".join(["analyses:", *query_help])
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_setting,
        metavar="PARAMETER=VALUE",
        help="such as first_scored_day=2026-01-31, days=7 or names=iban,phone",
    )
    query_parser.add_argument(
        "--output", help="a new Parquet folder; by default, print the first rows"
    )
    return parser


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _run_tracked_job(
    spark: SparkSession, job: Callable[..., None], *paths: str | None
) -> None:
    with create_tracker_from_config(spark) as tracker:
        job(spark, *paths, write=tracker.tracked(write_csv))


def _salary_totals(spark: SparkSession, options: argparse.Namespace) -> None:
    """Total salaries per department from two CSV inputs."""
    paths = (options.employees, options.departments, options.output, options.rejects)
    _run_tracked_job(spark, run_salary_job, *paths)


def _page_views(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write high-traffic pages enriched with site names, and their counts."""
    paths = (
        options.views,
        options.domains,
        options.enriched,
        options.counts,
        options.rejects,
    )
    _run_tracked_job(spark, run_page_view_job, *paths)


def _reconcile(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the salary and page view jobs on raw feeds and write a per-file reconciliation report."""
    outputs = Outputs(*(f"{options.output}/{name}" for name in Outputs._fields))
    lookups = read_departments(spark, options.departments), read_lookup(
        spark, options.domains
    )
    feeds = Feed(options.employees), Feed(options.views)
    report = reconcile_feeds(spark, *feeds, *lookups, outputs)
    write_csv(report, f"{options.output}/account", header=True, single_file=True)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run SQL files over Parquet tables, and write each result under the name of its file."""
    inputs = {name: spark.read.parquet(path) for name, path in options.table}
    writes = [
        SqlWrite(
            file.stem, file.read_text(encoding="utf-8"), f"{options.output}/{file.stem}"
        )
        for file in options.files
    ]
    run_sql_script(spark, inputs, writes)


def _copy(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rewrite CSV files using their inferred schema, without headers."""
    _run_tracked_job(spark, run_copy_job, options.input, options.output)


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a CSV column lineage report for all plans stored under a directory."""
    run_report_job(spark, options.folder, options.report, options.rejects)


def _archive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add recorded runs to an archive."""
    archive_runs(load_runs(spark, options.data_dir), options.folder)


def _prune(spark: SparkSession, options: argparse.Namespace) -> None:
    """Delete old runs from an archive, except those that produced a dataset's current contents."""
    decisions = prune_archive(spark, options.folder, timedelta(days=options.days))
    decisions.groupBy("verdict").count().show()


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact a directory of archive files into one deduplicated table."""
    compact_archive(read_stored_files(spark, options.folder), options.table)


def _snapshot(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store the latest plan of each application."""
    write_snapshot(
        load_table(spark, options.data_dir, "recorder_messages"), options.path
    )


def _sidecars(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a sidecar with the latest plan and event for each dataset."""
    messages = load_table(spark, options.data_dir, "recorder_messages")
    write_sidecars(messages, options.root, options.name)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job on incoming files, resuming from its last checkpoint."""
    source = options.input
    output = options.output
    interval = options.interval

    def read_stream(table: str) -> DataFrame:
        # A glob pattern lets the path match either a single file or a directory.
        return read_table_stream(
            spark, f"{source}/{{{table}}}.parquet", table, options.files_per_batch
        )

    if options.job == "page-views":
        domains = load_table(spark, source, "domain_codes")
        query = page_views.start_enrichment(
            read_stream("page_views"), domains, output, interval
        )
    elif options.job == "hourly-views":
        query = page_views.start_hourly_totals(
            read_stream("page_views"), output, interval=interval
        )
    elif options.job == "file-index":
        query = plans.start_folder_index(spark, source, output, interval)
    else:
        table, start_stream = _TABLE_STREAMS[options.job]
        query = start_stream(read_stream(table), output, interval=interval)
    query.awaitTermination()


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run an analysis on a directory of Parquet tables."""
    query = QUERIES[options.name]
    result = query(
        spark, options.data_dir, **_parse_query_arguments(query, dict(options.set))
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _parse_query_arguments(
    query: Callable, raw_args: dict[str, str]
) -> dict[str, object]:
    """Convert each string argument to the type of its parameter's default value."""
    parsers = {
        date: date.fromisoformat,
        int: int,
        str: str,
        tuple: lambda text: text.split(","),
    }
    _, _, *parameters = inspect.signature(query).parameters.values()
    param_types = {parameter.name: type(parameter.default) for parameter in parameters}
    if unknown := sorted(raw_args.keys() - param_types.keys()):
        raise ValueError(
            f"{query.__name__} takes {sorted(param_types)}, not {unknown}."
        )
    return {name: parsers[param_types[name]](text) for name, text in raw_args.items()}
