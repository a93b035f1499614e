"""Run the salary and page-view jobs on raw feeds, with a per-file reconciliation report."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletrace.jobs import page_views, salaries
from tabletrace.operators.columns import grouped
from tabletrace.scratch import cached, reliable_checkpoint
from tabletrace.sources.feeds import (
    FILE_PATH_SQL,
    Feed,
    select_feed_records,
    write_bad_lines,
)
from tabletrace.sources.filesystem import require_path


class Outputs(NamedTuple):
    """Output paths for the salary report, both page-view outputs and the malformed lines."""

    salary_totals: str
    enriched: str
    counts: str
    bad_lines: str


def reconcile_feeds(
    spark: SparkSession,
    employee_feed: Feed,
    view_feed: Feed,
    departments: DataFrame,
    domains: DataFrame,
    outputs: Outputs,
    part_suffix: str | None = None,
) -> DataFrame:
    """Run both jobs, reading each feed once, and return one row per feed and file.

    Each row counts the file's data lines (`n_lines`), malformed lines (`n_bad`), output rows after
    filtering and the lookup join (`n_rows`), and unmatched rows (`n_unmatched`). The per-file
    `control_total` values sum to the total of the job's output.

    Files whose URIs differ only in a suffix matching the regex `part_suffix` are treated as parts
    of one file. They share a row, whose total is summed exactly before it is cast to a double.
    """
    for name, path in outputs._asdict().items():
        require_path(path, f"path for {name}")

    with cached(salaries.validate_employee_feed(spark, employee_feed)) as lines:
        salaries.write_totals(
            select_feed_records(lines, employee_feed),
            departments,
            outputs.salary_totals,
        )
        write_bad_lines(lines, f"{outputs.bad_lines}/feed=employees")
        joined_df = salaries.join_departments(
            lines.where("NOT _is_header"), departments
        )
        employee_summary = _summarize_feed(
            "employees", lines, joined_df, "department.dept_id", "salary", part_suffix
        )

    with cached(page_views.validate_view_feed(spark, view_feed)) as lines:
        records = select_feed_records(lines, view_feed)
        page_views.write_outputs(records, domains, outputs.enriched, outputs.counts)
        write_bad_lines(lines, f"{outputs.bad_lines}/feed=page_views")
        joined_df = page_views.join_busy_pages_with_sites(
            lines.where("NOT _is_header"), domains
        )
        view_summary = _summarize_feed(
            "page_views",
            lines,
            joined_df,
            "d_code",
            "CAST(count AS DECIMAL(28))",
            part_suffix,
        )
    return employee_summary.union(view_summary)


def _summarize_feed(
    feed_name: str,
    lines: DataFrame,
    joined_df: DataFrame,
    lookup_key: str,
    amount_sql: str,
    part_suffix: str | None,
) -> DataFrame:
    """Count input lines and output rows in one aggregation, including header-only files."""
    combined_df = lines.select("_file_uri", "_is_header", "_reason").unionByName(
        joined_df.selectExpr(
            "_file_uri",
            f"{lookup_key} IS NULL AS is_unmatched",
            f"{amount_sql} AS amount",
        ),
        allowMissingColumns=True,
    )
    if part_suffix:
        base_uri = F.regexp_replace("_file_uri", f"(?:{part_suffix})$", "")
        combined_df = combined_df.withColumn("_file_uri", base_uri)
    summary = grouped(
        combined_df,
        ["_file_uri"],
        n_lines="count_if(NOT _is_header)",
        n_bad="count(_reason)",
        n_rows="count(is_unmatched)",
        n_unmatched="count_if(is_unmatched)",
        control_total="double(coalesce(sum(amount), 0))",
    )
    return reliable_checkpoint(
        summary.selectExpr(
            f"'{feed_name}' AS feed", FILE_PATH_SQL, "* EXCEPT (_file_uri)"
        )
    )
