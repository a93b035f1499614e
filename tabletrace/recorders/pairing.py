"""Pair plans with their execution events.

An application sends a plan, which stays pending until an event references it or a new plan
supersedes it. A simple join on the plan id would incorrectly accept repeated events and events
for superseded plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabletrace.operators.ordered import running_last, build_ordered_groups
from tabletrace.scratch import reliable_checkpoint
from tabletrace.sources.filesystem import require_path

VERDICT_COLUMNS = ("application_id", "seq", "plan_id", "verdict", "plan_seq")
VERDICT_SCHEMA = (
    "application_id STRING, seq BIGINT, plan_id STRING, verdict STRING, plan_seq BIGINT"
)


def classify_messages(messages: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate and classify plans and events, keeping their key columns and `extra_columns`.

    An event's `verdict` is `paired`, `plan_mismatch` or `no_pending_plan`. `plan_seq` is the `seq`
    of the pending plan, and `last_plan` contains the `extra_columns` of the latest plan.
    """
    plans_and_events = messages.where("kind IN ('plan', 'event')").select(
        "application_id", "seq", "kind", "plan_id", *extra_columns
    )
    plan_sql = f"IF(kind = 'plan', struct({', '.join(('seq', 'plan_id', *extra_columns))}), NULL)"
    # Later slices only need to know whether a subsequent event confirmed a slice's last plan.
    is_confirmation_sql = (
        "kind = 'event' AND plan_id = last_plan.plan_id AND seq > last_plan.seq"
    )
    confirmed_seq_sql = f"IF({is_confirmation_sql}, last_plan.seq, NULL)"
    history = (
        build_ordered_groups(plans_and_events.distinct(), ["application_id"], ["seq"])
        .with_earlier(last_plan=running_last(plan_sql))
        .with_earlier(last_confirmed=running_last(confirmed_seq_sql))
    )
    verdict_sql = """CASE
        WHEN kind = 'plan' THEN NULL
        WHEN plan_seq IS NULL THEN 'no_pending_plan'
        WHEN plan_id = last_plan.plan_id THEN 'paired'
        ELSE 'plan_mismatch' END"""
    return history.rows.selectExpr(
        "* EXCEPT (last_confirmed)", "nullif(last_plan.seq, last_confirmed) AS plan_seq"
    ).selectExpr("*", f"{verdict_sql} AS verdict")


def get_event_verdicts(messages: DataFrame) -> DataFrame:
    """Return `VERDICT_COLUMNS` for each distinct event without reading payloads."""
    return classify_messages(messages).where("kind = 'event'").select(*VERDICT_COLUMNS)


def get_payloads(messages: DataFrame, kind: str) -> DataFrame:
    """Return `plan_json` keyed by `plan_seq`, or `event_json` keyed by `seq`, per application."""
    seq_column = "plan_seq" if kind == "plan" else "seq"
    return messages.where(f"kind = '{kind}'").selectExpr(
        "application_id", f"seq AS {seq_column}", f"payload_json AS {kind}_json"
    )


def with_payload(verdicts: DataFrame, messages: DataFrame, kind: str) -> DataFrame:
    """Join each verdict to the payload of its `event` or pending `plan`, depending on `kind`."""
    payloads = get_payloads(messages, kind)
    join_keys = payloads.columns[:2]
    return verdicts.join(payloads.dropDuplicates(join_keys), join_keys)


def write_pairs_and_rejects(
    messages: DataFrame, pairs_path: str, reject_path: str
) -> None:
    """Write matched pairs with both payloads, and rejected events with their verdicts."""
    pairs_path = require_path(pairs_path, "path for pairs")
    reject_path = require_path(reject_path, "reject path")
    verdicts = reliable_checkpoint(
        with_payload(get_event_verdicts(messages), messages, "event")
    )
    pairs = with_payload(verdicts.where("verdict = 'paired'"), messages, "plan")
    pairs.write.parquet(pairs_path, mode="overwrite")
    verdicts.where("verdict != 'paired'").write.parquet(reject_path, mode="overwrite")
