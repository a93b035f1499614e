"""Configure a tracker's recorders in code or through Spark configuration.

The settings are standard Spark properties, so they can come from `spark-defaults.conf`, a
`--properties-file` or `--conf`. All keys use the prefix `spark.tabletrace.`:

- `recorders`: a comma-separated list of `archive`, `snapshot`, `sidecar`, `report`, `tables` and
  `console`. Tracking is disabled if unset.
- `<recorder>.path`: the recorder's output path; required for all except `console`.
- `sidecar.name`: overrides the default sidecar path, relative to its dataset.
- `application`: an optional label for the runs.
- `required`: set to `false` to let a job succeed even if its lineage could not be recorded.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tabletrace.plans.direct import column_lineage
from tabletrace.recorders.archive import archive_runs
from tabletrace.recorders.report import format_report_lines, write_report_lines
from tabletrace.recorders.sidecars import write_sidecars
from tabletrace.recorders.snapshot import write_snapshot
from tabletrace.recorders.stored import SIDECAR_NAME
from tabletrace.sources.filesystem import require_path
from tabletrace.tracking.tracker import Recorder, Tracker

SETTING_PREFIX = "spark.tabletrace"


def archive_recorder(folder: str) -> Recorder:
    """Create a recorder that archives every run in `folder`."""
    return lambda runs, _: archive_runs(runs, folder)


def snapshot_recorder(path: str) -> Recorder:
    """Create a recorder that stores only the latest plan at `path`."""
    return lambda _, messages: write_snapshot(messages, path)


def sidecar_recorder(root: str, name: str = SIDECAR_NAME) -> Recorder:
    """Create a recorder that writes the plan and event to `name` in each output under `root`."""
    return lambda _, messages: write_sidecars(messages, root, name)


def report_recorder(path: str) -> Recorder:
    """Create a recorder that overwrites the lineage report at `path` once, then appends to it."""
    mode = "overwrite"

    def record(runs: DataFrame, _messages: DataFrame) -> None:
        nonlocal mode
        write_report_lines(format_report_lines(column_lineage(runs)), path, mode)
        mode = "append"

    return record


def table_recorder(data_dir: str) -> Recorder:
    """Create a recorder that appends to `plan_runs` and `recorder_messages`.

    All analyses read from these tables.
    """

    def record(runs: DataFrame, messages: DataFrame) -> None:
        for name, df in (("plan_runs", runs), ("recorder_messages", messages)):
            df.hint("rebalance").write.parquet(
                f"{data_dir}/{name}.parquet", mode="append"
            )

    return record


def console_recorder(runs: DataFrame, _messages: DataFrame) -> None:
    """Print the lineage report for the tracked writes."""
    for row in format_report_lines(column_lineage(runs)).toLocalIterator():
        print(row.line)


def create_tracker_from_config(
    spark: SparkSession, overrides: Mapping[str, str] | None = None
) -> Tracker:
    """Create a tracker from the session config. Keys in `overrides` omit `SETTING_PREFIX`."""

    def get_conf(key: str) -> str:
        return (
            (overrides or {})
            .get(key, spark.conf.get(f"{SETTING_PREFIX}.{key}", ""))
            .strip()
        )

    recorder_factories = {
        "archive": archive_recorder,
        "snapshot": snapshot_recorder,
        "sidecar": lambda root: sidecar_recorder(
            root, get_conf("sidecar.name") or SIDECAR_NAME
        ),
        "report": report_recorder,
        "tables": table_recorder,
    }
    recorders = []
    for name in get_conf("recorders").replace(",", " ").split():
        if name == "console":
            recorders.append(console_recorder)
        elif name in recorder_factories:
            path = require_path(
                get_conf(f"{name}.path"), f"setting {SETTING_PREFIX}.{name}.path"
            )
            recorders.append(recorder_factories[name](path))
        else:
            raise ValueError(
                f"Unknown recorder {name!r} in {SETTING_PREFIX}.recorders."
            )
    required = get_conf("required").lower() != "false"
    return Tracker(spark, recorders, get_conf("application") or None, required)
