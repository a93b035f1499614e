"""Extract run outcomes from execution events."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabletrace.functions.json_text import parse_json_strict
from tabletrace.operators.columns import with_columns_evaluated_once, grouped

_EVENT_SCHEMA = """STRUCT<
    error: STRING,
    durationNs: BIGINT,
    extra: STRUCT<writeMetrics: STRUCT<numOutputRows: BIGINT>>>"""


def with_event_fields(messages: DataFrame) -> DataFrame:
    """Add `failed`, `duration_ns` and `rows_written` from each event's payload.

    All three are null for plan messages and malformed payloads. Non-positive durations become null.
    """
    event_sql = (
        f"IF(kind = 'event', {parse_json_strict('payload_json', _EVENT_SCHEMA)}, NULL)"
    )
    return with_columns_evaluated_once(messages, event=event_sql).selectExpr(
        "* EXCEPT (event)",
        "IF(event IS NULL, NULL, event.error IS NOT NULL) AS failed",
        "IF(event.durationNs > 0, event.durationNs, NULL) AS duration_ns",
        "event.extra.writeMetrics.numOutputRows AS rows_written",
    )


def with_outcomes(runs: DataFrame, messages: DataFrame) -> DataFrame:
    """Left join each run to the `with_event_fields` columns of its first matching event."""
    join_keys = ["plan_id", "application_id"]
    events = with_event_fields(messages.where("kind = 'event' AND plan_id IS NOT NULL"))
    first_events = grouped(
        events,
        join_keys,
        outcome="min_by(struct(failed, duration_ns, rows_written), seq)",
    )
    return runs.join(
        first_events.selectExpr(*join_keys, "outcome.*"), join_keys, "left"
    )
