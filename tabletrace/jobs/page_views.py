"""Enrich high-traffic pages with site names and write them as CSV files or daily totals."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletrace.functions.csv_text import DECIMAL_TYPE
from tabletrace.functions.times import format_month
from tabletrace.operators.columns import grouped
from tabletrace.scratch import cached
from tabletrace.sources.csv_files import read_lookup, write_csv
from tabletrace.sources.feeds import (
    Feed,
    as_feed,
    validate_feed,
    select_feed_records,
    write_bad_lines,
)
from tabletrace.sources.filesystem import require_path
from tabletrace.sources.partitioned import PartitionedTable

# A page is busy if it is strictly above both thresholds.
BUSY_RESPONSE_SIZE = 1000
BUSY_VIEW_COUNT = 10
_IS_BUSY = (
    f"total_response_size > {BUSY_RESPONSE_SIZE} AND count_views > {BUSY_VIEW_COUNT}"
)

NAMED_VIEWS_SQL = """
    SELECT v.count_views AS count, d.d_code, d.d_name AS domain
    FROM views v LEFT JOIN domains d ON v.domain_code = d.d_code"""

_TOTALS_SCHEMA = (
    "view_date DATE, domain STRING, n_rows BIGINT, total_views BIGINT, total_bytes BIGINT, "
    "view_month STRING"
)


def filter_busy_pages(views: DataFrame) -> DataFrame:
    """Keep rows above both thresholds. Rows with a null in either column are dropped."""
    return views.where(_IS_BUSY)


def select_view_counts(views: DataFrame) -> DataFrame:
    """Rename the page-view columns to match the job's output schema."""
    return views.withColumnsRenamed(
        {"domain_code": "site_code", "count_views": "count"}
    )


def join_busy_pages_with_sites(views: DataFrame, domains: DataFrame) -> DataFrame:
    """Left join busy pages to `domain` names by site code. Duplicate lookup codes fan out rows."""
    domain_names = domains.selectExpr("d_code", "d_name AS domain")
    return select_view_counts(filter_busy_pages(views)).join(
        domain_names, F.expr("site_code = d_code"), "left"
    )


def enrich_views(views: DataFrame, domains: DataFrame) -> DataFrame:
    """Return `(count, domain, d_code)`. The code comes from the lookup and is null if unmatched."""
    return join_busy_pages_with_sites(views, domains).select(
        "count", "domain", "d_code"
    )


def validate_view_feed(spark: SparkSession, feed: Feed) -> DataFrame:
    """Validate the lines of a page-view feed with `validate_feed`. Site codes remain strings."""
    numeric_types = {"count_views": "bigint", "total_response_size": DECIMAL_TYPE}
    return validate_feed(spark, feed, ["domain_code"], numeric_types)


def write_outputs(
    views: DataFrame,
    domains: DataFrame,
    enriched_path: str,
    counts_path: str,
    write: Callable[..., None] = write_csv,
) -> None:
    """Write the `enrich_views` result and, separately, its `count` column as headerless CSV."""
    enriched = enrich_views(views, domains)
    write(enriched, enriched_path)
    write(enriched.select("count"), counts_path)


def run_page_view_job(
    spark: SparkSession,
    views: Feed | str,
    domains_path: str,
    enriched_path: str,
    counts_path: str,
    reject_path: str | None = None,
    lookup_record_end: str | None = None,
    write: Callable[..., None] = write_csv,
) -> None:
    """Run `write_outputs` on two CSV inputs, reading the page views once for all outputs.

    A line with a malformed number or the wrong field count is still processed using its valid
    fields. It is also reported at `reject_path`, which defaults to a hidden directory under
    `enriched_path`. Pass a tracked `write` to record the job's lineage.
    """
    enriched_path = require_path(enriched_path, "path of the enriched output")
    counts_path = require_path(counts_path, "path of the counts output")
    feed = as_feed(views)
    domains = read_lookup(spark, domains_path, lookup_record_end)
    with cached(
        validate_view_feed(spark, feed).where(f"{_IS_BUSY} OR _reason IS NOT NULL")
    ) as lines:
        write_outputs(
            select_feed_records(lines, feed), domains, enriched_path, counts_path, write
        )
        write_bad_lines(lines, reject_path or f"{enriched_path}/_rejected/lines")


def load_daily_views(
    views: DataFrame, domains: DataFrame, path: str, batch_name: str
) -> None:
    """Add one batch of page views to the table of daily totals per site name at `path`.

    Aggregated totals do not record which batches they include, so each batch's totals are stored
    in a ledger under its name, and the affected monthly partitions are recomputed from the ledger.
    This makes reloading a batch idempotent, including after a failure.
    """
    if not re.fullmatch(r"[\w.-]+", batch_name):
        raise ValueError(
            f"A batch name holds only letters, digits, '_', '.' and '-': {batch_name!r}"
        )
    table = _daily_views_table(views.sparkSession, path)
    dated_views = join_busy_pages_with_sites(views, domains).selectExpr(
        "*",
        "CAST(view_hour AS DATE) AS view_date",
        f"{format_month('view_hour')} AS view_month",
    )
    group_keys = ["view_month", "view_date", "domain"]
    batch_totals = grouped(
        dated_views,
        group_keys,
        n_rows="count(1)",
        total_views="sum(count)",
        total_bytes="sum(total_response_size)",
    )
    batch_totals, affected_months = table.prepare(
        batch_totals.withColumn("batch", F.lit(batch_name))
    )
    if not affected_months:
        return
    ledger = replace(table, path=f"{path}/_ledger/totals")
    batch_totals.write.option("partitionOverwriteMode", "dynamic").parquet(
        ledger.path, mode="overwrite", partitionBy=["view_month", "batch"]
    )
    aggregations = {
        name: f"sum({name})" for name in ("n_rows", "total_views", "total_bytes")
    }
    table.overwrite_partitions(
        grouped(ledger.read(affected_months), group_keys, **aggregations)
    )


def read_daily_views(spark: SparkSession, path: str) -> DataFrame:
    """Read `load_daily_views` output as `(view_date, domain, n_rows, total_views, total_bytes)`."""
    return _daily_views_table(spark, path).read().drop("view_month")


def _daily_views_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, _TOTALS_SCHEMA, "view_month")
