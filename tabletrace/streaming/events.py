"""Streaming jobs for recorder messages: plan-event pairing and alerts for unconfirmed plans.

A message may arrive days late and invalidate an earlier result, so no watermark can finalize
results. They are therefore persisted in tables, and each micro-batch updates only the results it
affects.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tabletrace.functions.times import format_day, epoch_micros
from tabletrace.operators.columns import grouped, last_per_key
from tabletrace.operators.joins import prepare_join_side
from tabletrace.recorders.pairing import (
    VERDICT_COLUMNS,
    VERDICT_SCHEMA,
    get_event_verdicts,
    with_payload,
)
from tabletrace.scratch import reliable_checkpoint, checkpointed_with
from tabletrace.sources.layered import LayeredTable
from tabletrace.sources.partitioned import PartitionedTable
from tabletrace.sources.tables import SCHEMAS
from tabletrace.streaming.runner import read_batches, start, write_batch

CONFIRMATION_DEADLINE = timedelta(minutes=10)

_EXTENT_SCHEMA = (
    "application_id STRING, first_batch BIGINT, last_batch BIGINT, last_seq BIGINT, "
    "first_plan BIGINT, last_plan BIGINT"
)
_WATCH_SCHEMA = (
    "application_id STRING, seq BIGINT, kind STRING, plan_id STRING, sent_at TIMESTAMP_NTZ, "
    "day STRING"
)


def start_pairing(
    messages: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert event verdicts into `<folder>/verdicts` and log messages to `<folder>/messages`."""
    log = MessageLog(messages.sparkSession, folder)
    table = _verdict_table(messages.sparkSession, folder)

    def upsert_verdicts(batch_df: DataFrame, batch_id: int) -> None:
        log.add(batch_df, batch_id)
        verdicts = get_event_verdicts(log.affected_by(batch_id))
        table.add(verdicts.selectExpr("*", f"{batch_id}L AS batch_id"), batch_id)

    return start(
        messages.where("kind IN ('plan', 'event')"), upsert_verdicts, folder, interval
    )


def read_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest verdict for each event received."""
    return _verdict_table(spark, folder).read().select(*VERDICT_COLUMNS)


def read_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the matched plan-event pairs with their `plan_json` and `event_json` payloads."""
    log = MessageLog(spark, folder).read()
    pairs = read_verdicts(spark, folder).where("verdict = 'paired'")
    return with_payload(with_payload(pairs, log, "event"), log, "plan")


def start_alerts(
    messages: DataFrame,
    folder: str,
    deadline: timedelta = CONFIRMATION_DEADLINE,
    interval: str | None = None,
) -> StreamingQuery:
    """Track plans with no confirming event within `deadline` in `<folder>/watch`.

    The table holds unconfirmed plans and all events. An alert is cleared when its event arrives.
    """
    if not timedelta(0) < deadline <= timedelta(days=1):
        raise ValueError("The deadline must be positive and at most one day.")
    table = _watch_table(messages.sparkSession, folder)
    micros = deadline // timedelta(microseconds=1)
    # An event just after midnight may confirm the previous day's plans, so write it to both days.
    window_start = (
        f"IF(kind = 'event', sent_at - INTERVAL {micros} MICROSECONDS, sent_at)"
    )
    by_day = messages.where(
        "kind = 'plan' OR (kind = 'event' AND plan_id IS NOT NULL)"
    ).selectExpr(
        "application_id",
        "seq",
        "kind",
        "plan_id",
        "sent_at",
        f"explode(array_distinct(array({format_day('sent_at')}, {format_day(window_start)}))) AS day",
    )

    def update_alerts(batch_df: DataFrame, _: int) -> None:
        table.merge(batch_df, lambda df: _drop_confirmed_plans(df.distinct(), micros))

    return start(by_day, update_alerts, folder, interval)


def read_alerts(
    spark: SparkSession, folder: str, sent_before: datetime | None = None
) -> DataFrame:
    """Return `(application_id, seq, plan_id, sent_at)` for each unconfirmed plan.

    While the stream is running, pass the current UTC time minus the deadline as `sent_before` to
    exclude plans whose deadline has not yet expired.
    """
    alerts = _watch_table(spark, folder).read().where("kind = 'plan'")
    if sent_before:
        alerts = alerts.where(
            f"sent_at < TIMESTAMP_NTZ '{sent_before:%Y-%m-%d %H:%M:%S.%f}'"
        )
    return alerts.select("application_id", "seq", "plan_id", "sent_at")


@dataclass(frozen=True)
class MessageLog:
    """Messages stored by batch, with *extents*: `seq` bounds per application and batch range."""

    spark: SparkSession
    folder: str

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        write_batch(batch_df, f"{self.folder}/messages", batch_id)
        plan_seq = "IF(kind = 'plan', seq, NULL)"
        extents = grouped(
            self.read([batch_id]),
            ["application_id"],
            first_batch=f"{batch_id}L",
            last_batch=f"{batch_id}L",
            last_seq="max(seq)",
            first_plan=f"min({plan_seq})",
            last_plan=f"max({plan_seq})",
        )
        self._extents.add(extents, batch_id)

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        schema = SCHEMAS["recorder_messages"]
        return read_batches(self.spark, f"{self.folder}/messages", schema, batch_ids)

    def affected_by(self, batch_id: int) -> DataFrame:
        """Return each application's range of messages whose verdicts the batch may change.

        A plan resets an application's pairing state, so the range can start at any plan before the
        batch's first message. Only batches whose extents overlap a range are read.
        """
        affected_apps = grouped(
            self.read([batch_id]), ["application_id"], first_new="min(seq)"
        )
        prior_plan = (
            "array_max(filter(array(first_plan, last_plan), seq -> seq <= first_new))"
        )
        start_seq = (
            f"coalesce(max({prior_plan}) OVER (PARTITION BY application_id), first_new)"
        )
        extents = self._extents.read_layers().join(affected_apps, "application_id")
        overlapping, metrics = checkpointed_with(
            extents.selectExpr("*", f"{start_seq} AS start").where("last_seq >= start"),
            spans="collect_set(array(first_batch, last_batch))",
        )
        batch_ids = {
            i for first, last in metrics["spans"] for i in range(first, last + 1)
        }
        range_starts = prepare_join_side(
            overlapping.select("application_id", "start").distinct()
        )
        return (
            self.read(batch_ids)
            .join(range_starts, "application_id")
            .where("seq >= start")
        )

    @property
    def _extents(self) -> LayeredTable:
        return LayeredTable(
            self.spark, f"{self.folder}/extents", _EXTENT_SCHEMA, _compact_extents
        )


def _compact_extents(extents: DataFrame) -> DataFrame:
    """Compact each application's extents into a logarithmic number of age buckets.

    A message that is N batches late then requires reading only a small multiple of N batches.
    """
    age = "max(last_batch) OVER (PARTITION BY application_id) - first_batch + 1"
    return grouped(
        extents.selectExpr("*", f"floor(log2({age})) AS age_class"),
        ["application_id", "age_class"],
        first_batch="min(first_batch)",
        last_batch="max(last_batch)",
        last_seq="max(last_seq)",
        first_plan="min(first_plan)",
        last_plan="max(last_plan)",
    ).drop("age_class")


def _drop_confirmed_plans(messages: DataFrame, deadline_micros: int) -> DataFrame:
    """Drop plans confirmed by an event, using time buckets to avoid a range join.

    The bucket width equals the deadline. A plan is confirmed if and only if the last event in its
    bucket is at or after the plan, or the first event in the next bucket is within the deadline.
    """
    bucketed = messages.selectExpr(
        "*", f"{epoch_micros('sent_at')} AS time"
    ).selectExpr("*", f"time - pmod(time, {deadline_micros}) AS cell")
    join_keys = ["application_id", "plan_id", "cell"]
    events = bucketed.where("kind = 'event'").selectExpr(
        "* EXCEPT (cell)",
        f"posexplode(array(cell, cell - {deadline_micros})) AS (ahead, cell)",
    )
    bounds = grouped(
        events,
        join_keys,
        last_here="max(time) FILTER (WHERE ahead = 0)",
        first_next="min(time) FILTER (WHERE ahead = 1)",
    )
    is_confirmed = (
        f"(last_here >= time OR first_next <= time + {deadline_micros}) IS TRUE"
    )
    plans = bucketed.where("kind = 'plan'").join(
        reliable_checkpoint(bounds), join_keys, "left"
    )
    return (
        plans.where(f"NOT ({is_confirmed})")
        .select(*messages.columns)
        .union(messages.where("kind = 'event'"))
    )


def _verdict_table(spark: SparkSession, folder: str) -> LayeredTable:
    dedupe = partial(last_per_key, keys=["application_id", "seq"], order=["batch_id"])
    return LayeredTable(
        spark, f"{folder}/verdicts", f"{VERDICT_SCHEMA}, batch_id BIGINT", dedupe
    )


def _watch_table(spark: SparkSession, folder: str) -> PartitionedTable:
    return PartitionedTable(spark, f"{folder}/watch", _WATCH_SCHEMA, "day")
