"""Streaming jobs for page views: enrichment with two sinks, and hourly aggregation."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tabletrace.functions.times import truncate_to_hour
from tabletrace.jobs.page_views import enrich_views
from tabletrace.operators.columns import grouped
from tabletrace.scratch import cached
from tabletrace.sources.layered import LayeredTable
from tabletrace.streaming.runner import read_batches, start, write_batch

_HOURLY_KEYS = ("hour_start", "domain_code")
_HOURLY_SCHEMA = (
    "hour_start TIMESTAMP_NTZ, domain_code STRING, n_rows BIGINT, total_views BIGINT, "
    "total_bytes BIGINT"
)


def start_enrichment(
    views: DataFrame, domains: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Append enriched high-traffic pages to `<folder>/enriched` and counts to `<folder>/counts`."""

    def write_outputs(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            write_batch(batch_df, f"{folder}/enriched", batch_id)
            write_batch(batch_df.select("count"), f"{folder}/counts", batch_id)

    return start(enrich_views(views, domains), write_outputs, folder, interval)


def read_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Read the enriched page views written by `start_enrichment`."""
    return read_batches(
        spark, f"{folder}/enriched", "count INT, domain STRING, d_code STRING"
    )


def start_hourly_totals(
    views: DataFrame,
    folder: str,
    max_delay_hours: int = 48,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain totals per domain and hour in `<folder>/totals`.

    Rows with a null or future hour, or more than `max_delay_hours` late, are quarantined in
    `<folder>/set_aside`. Lateness is based on each row's arrival time, and each batch's totals are
    added exactly once, so the result is independent of batch boundaries and row order.
    """
    max_delay = f"INTERVAL {max_delay_hours:d} HOURS"
    on_time = f"(arrived_at BETWEEN view_hour AND view_hour + {max_delay}) IS TRUE"
    table = _hourly_table(views.sparkSession, folder)

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            write_batch(
                batch_df.where(f"NOT ({on_time})"), f"{folder}/set_aside", batch_id
            )
            totals = grouped(
                batch_df.where(on_time).selectExpr(
                    "*", f"{truncate_to_hour('view_hour')} AS hour_start"
                ),
                _HOURLY_KEYS,
                n_rows="count(1)",
                total_views="sum(count_views)",
                total_bytes="sum(total_response_size)",
            )
            table.add(totals, batch_id)

    return start(views, update_totals, folder, interval)


def read_hourly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Read the hourly totals, including hours that may still receive data.

    Returns `(hour_start, domain_code, n_rows, total_views, total_bytes)`.
    """
    return _hourly_table(spark, folder).read()


def _hourly_table(spark: SparkSession, folder: str) -> LayeredTable:
    sums = {name: f"sum({name})" for name in ("n_rows", "total_views", "total_bytes")}
    aggregate = partial(grouped, keys=_HOURLY_KEYS, **sums)
    return LayeredTable(spark, f"{folder}/totals", _HOURLY_SCHEMA, aggregate)
