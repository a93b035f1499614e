"""Run SQL queries over a directory of Parquet tables with lineage tracking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabletrace.monitoring.summaries import build_write_audit
from tabletrace.scratch import scratch_folder
from tabletrace.sources.tables import load_runs, load_table
from tabletrace.tracking.scripts import SqlWrite, run_sql_script

STAFF_REPORTS = {
    "pay_context": """
        SELECT emp_id,
               sum(salary) OVER (PARTITION BY dept_id) AS dept_total,
               (SELECT max(salary) FROM employees) AS top_salary
        FROM employees""",
    "name_parts": """
        SELECT emp_id, explode(array_remove(split(name, ' '), '')) AS name_part FROM employees""",
    "subtotals": """
        WITH placed AS (
            SELECT d.dept_name, e.gender, e.salary
            FROM employees e LEFT JOIN departments d ON e.dept_id = d.dept_id)
        SELECT dept_name, gender, sum(salary) AS total_sal
        FROM placed GROUP BY ROLLUP (dept_name, gender)""",
}


def run_tracked_staff_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three SQL staff reports and return their recorded column lineage."""
    output_dir = scratch_folder(spark, "sql-script")
    run_sql_script(
        spark,
        {
            name: load_table(spark, data_dir, name)
            for name in ("employees", "departments")
        },
        [
            SqlWrite(name, query, f"{output_dir}/{name}")
            for name, query in STAFF_REPORTS.items()
        ],
        {"recorders": "tables", "tables.path": output_dir},
    )
    audit_df = build_write_audit(
        load_runs(spark, output_dir), load_table(spark, output_dir, "recorder_messages")
    )
    return audit_df.selectExpr(
        "app_name AS write_name",
        "lower(target_column) AS target_column",
        "regexp_extract(source_dataset, '([^/]*)[.]parquet$', 1) AS source_table",
        "lower(source_column) AS source_column",
        "rows_written AS n_rows",
    ).distinct()
