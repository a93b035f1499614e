"""Track lineage for a job's DataFrame writes."""

from __future__ import annotations

import functools
import itertools
import json
import logging
import time
import uuid
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tabletrace.sources.filesystem import qualify_path
from tabletrace.sources.tables import local_table
from tabletrace.tracking.capture import build_plan_document

# A recorder persists the runs DataFrame, the messages DataFrame, or output derived from them.
Recorder = Callable[[DataFrame, DataFrame], object]

_log = logging.getLogger(__name__)

# All trackers share one message sequence because they belong to the same Spark application.
_message_counter = itertools.count(1)


class Tracker:
    """Captures a plan and an event for each tracked write and sends them to its recorders.

    >>> with Tracker(spark, [archive_recorder("/lineage/runs")]) as tracker:
    ...     run_copy_job(spark, "/landing/views", "/clean/views", write=tracker.tracked(write_csv))

    Each write is recorded as soon as it succeeds or fails. A recorder failure fails the job unless
    `required` is false. Only failed recorders are retried with their buffered records, after the
    next write and on context exit.
    """

    def __init__(
        self,
        spark: SparkSession,
        recorders: Sequence[Recorder],
        application: str | None = None,
        required: bool = True,
    ) -> None:
        self._spark = spark
        self._recorders = recorders
        self._application = application
        self._required = required
        # Per-recorder buffers of runs and messages that have not been persisted yet.
        self._backlogs: list[tuple[list[tuple], list[tuple]]] = [
            ([], []) for _ in recorders
        ]

    def __enter__(self) -> Tracker:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.flush()

    def tracked(
        self, write_fn: Callable[..., None], job_name: str | None = None
    ) -> Callable[..., None]:
        """Wrap `write_fn(df, path, ...)` with lineage tracking. It must write every row of `df`.

        Runs are named `job_name`, which defaults to the Spark application name.
        """
        if not self._recorders:
            return write_fn

        @functools.wraps(write_fn)
        def tracked_write(
            df: DataFrame, path: str, *args: object, **options: object
        ) -> None:
            plan_id = self._note_plan(
                df, path, job_name or self._spark.sparkContext.appName
            )
            observation = Observation()
            start_ns = time.monotonic_ns()
            try:
                write_fn(
                    df.observe(observation, F.count("*").alias("numOutputRows")),
                    path,
                    *args,
                    **options,
                )
            except Exception as error:
                self._note_event(plan_id, start_ns, error=repr(error))
                raise
            else:
                self._note_event(plan_id, start_ns, metrics=observation.get)
            finally:
                self.flush()

        return tracked_write

    def flush(self) -> None:
        """Send each recorder its buffered runs and messages."""
        failures = []
        for recorder, (runs, messages) in zip(
            self._recorders, self._backlogs, strict=True
        ):
            if not runs:
                continue
            try:
                recorder(
                    local_table(self._spark, "plan_runs", runs),
                    local_table(self._spark, "recorder_messages", messages),
                )
            except Exception as error:
                _log.exception("Lineage was not recorded.")
                failures.append(error)
            else:
                runs.clear()
                messages.clear()
        if failures and self._required:
            raise failures[0]

    def _note_plan(self, df: DataFrame, path: str, job_name: str) -> str:
        plan_id, now = str(uuid.uuid4()), _utc_now()
        plan_json = json.dumps(
            build_plan_document(df, qualify_path(self._spark, path), plan_id)
        )
        application_id = self._spark.sparkContext.applicationId
        for runs, _ in self._backlogs:
            runs.append(
                (
                    plan_id,
                    job_name,
                    self._application,
                    application_id,
                    now,
                    now,
                    plan_json,
                )
            )
        self._note_message("plan", plan_id, plan_json)
        return plan_id

    def _note_event(
        self,
        plan_id: str,
        start_ns: int,
        error: str | None = None,
        metrics: dict | None = None,
    ) -> None:
        event = {
            "planId": plan_id,
            "timestamp": time.time_ns() // 1_000_000,
            "durationNs": time.monotonic_ns() - start_ns,
            "error": error,
            "extra": {
                "appId": self._spark.sparkContext.applicationId,
                "writeMetrics": metrics,
            },
        }
        self._note_message("event", plan_id, json.dumps(event))

    def _note_message(self, message_type: str, plan_id: str, payload: str) -> None:
        application_id = self._spark.sparkContext.applicationId
        now = _utc_now()
        message = (
            application_id,
            next(_message_counter),
            message_type,
            plan_id,
            now,
            now,
            payload,
        )
        for _, messages in self._backlogs:
            messages.append(message)


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)
