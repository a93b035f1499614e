"""Queries that run the business jobs and their steps on a directory of Parquet tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabletrace.jobs import csv_intake, page_views, salaries
from tabletrace.jobs.lookups import audit_lookup, run_sql_with_views
from tabletrace.scratch import scratch_folder
from tabletrace.sources.csv_files import RECORD_DELIMITER, read_csv_columns, write_csv
from tabletrace.sources.tables import SCHEMAS, split_by_date, load_table


def filter_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page views that exceed both busy-page thresholds."""
    return page_views.filter_busy_pages(load_table(spark, data_dir, "page_views"))


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts for all page views, using the page-view job's column names."""
    renamed_df = page_views.select_view_counts(
        load_table(spark, data_dir, "page_views")
    )
    return renamed_df.select("site_code", "count", "total_response_size")


def table_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's ID and the `dept_id` from both sides of the department join."""
    return salaries.join_departments(*_staff_tables(spark, data_dir)).selectExpr(
        "employee.emp_id", "employee.dept_id AS emp_dept_id", "department.dept_id"
    )


def left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join busy pages to their site names, keeping both join keys."""
    joined_df = page_views.join_busy_pages_with_sites(*_view_tables(spark, data_dir))
    return joined_df.select("site_code", "page_title", "count", "d_code", "domain")


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, gender, department name and salary of all staff."""
    return salaries.build_staff(*_staff_tables(spark, data_dir))


def literal_column(
    spark: SparkSession, data_dir: str, org_name: str = "Example Org"
) -> DataFrame:
    """Return all staff with their departments and a literal `org_name` column."""
    return salaries.build_staff_listing(*_staff_tables(spark, data_dir), org_name)


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total salary per department name."""
    return salaries.salary_totals(project_columns(spark, data_dir))


def csv_sink_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write busy pages with their sites as CSV without a header, and read the output back."""
    path = scratch_folder(spark, "enriched-views")
    enriched_df = page_views.enrich_views(*_view_tables(spark, data_dir))
    write_csv(enriched_df, path)
    return read_csv_columns(
        spark, path, dict(enriched_df.dtypes), record_end=RECORD_DELIMITER
    )


def csv_sink_single_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the salary totals as one CSV file with a header, and read the output back."""
    path = scratch_folder(spark, "salary-totals")
    totals_df = group_sum(spark, data_dir)
    write_csv(totals_df, path, header=True, single_file=True)
    return read_csv_columns(
        spark, path, dict(totals_df.dtypes), header=True, record_end=RECORD_DELIMITER
    )


def temp_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the staff as a temporary view and select all rows from it."""
    return sql_group_sum(spark, data_dir, f"SELECT * FROM {salaries.STAFF_VIEW}")


def sql_group_sum(
    spark: SparkSession, data_dir: str, query: str = salaries.SALARY_TOTALS_SQL
) -> DataFrame:
    """Run SQL on the staff temp view; by default, sum salaries per department name."""
    return run_sql_with_views(
        query, **{salaries.STAFF_VIEW: project_columns(spark, data_dir)}
    )


def sql_left_join(
    spark: SparkSession, data_dir: str, query: str = page_views.NAMED_VIEWS_SQL
) -> DataFrame:
    """Run SQL on the `views` and `domains` temp views; by default, look up site names."""
    views, domains = _view_tables(spark, data_dir)
    return run_sql_with_views(query, views=views, domains=domains)


def lookup_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report department and site lookup keys that are unmatched, unused or cause join fan-out."""
    employees, departments = _staff_tables(spark, data_dir)
    views, domains = _view_tables(spark, data_dir)
    department_audit = audit_lookup(employees, "dept_id", departments, "dept_id")
    site_audit = audit_lookup(views, "domain_code", domains, "d_code")
    return department_audit.selectExpr("'departments' AS lookup_name", "*").union(
        site_audit.selectExpr("'domain_codes'", "*")
    )


def manager_payroll_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up headcount and salary over each manager's direct and indirect reports."""
    return salaries.payroll_by_manager(load_table(spark, data_dir, "employees"))


def daily_domain_views_upsert(
    spark: SparkSession, data_dir: str, second_batch: date = date(2025, 3, 1)
) -> DataFrame:
    """Upsert daily totals per site name in two batches split by arrival date, and return them."""
    views, domains = _view_tables(spark, data_dir)
    path = scratch_folder(spark, "daily-views")
    for batch_id, batch in enumerate(split_by_date(views, "arrived_at", second_batch)):
        page_views.load_daily_views(batch, domains, path, batch_name=str(batch_id))
    return page_views.read_daily_views(spark, path)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw employee feed, and report each data line as loaded or quarantined."""
    output_dir = scratch_folder(spark, "employee-intake")
    lines = load_table(spark, data_dir, "csv_lines").where("feed = 'employees'")
    schema = StructType.fromDDL(SCHEMAS["employees"])
    csv_intake.load_lines(
        lines, schema, f"{output_dir}/records", f"{output_dir}/quarantine"
    )
    line_ddl = "file_path STRING, line_no BIGINT"
    valid_df = spark.read.schema(f"{line_ddl}, {SCHEMAS['employees']}").parquet(
        f"{output_dir}/records"
    )
    quarantined_df = spark.read.schema(f"{line_ddl}, reason STRING").parquet(
        f"{output_dir}/quarantine"
    )
    return valid_df.selectExpr(
        "file_path", "line_no", "'ok' AS status", *schema.names
    ).unionByName(
        quarantined_df.withColumnRenamed("reason", "status"), allowMissingColumns=True
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each raw CSV column, per file and per feed."""
    return csv_intake.profile_column_types(load_table(spark, data_dir, "csv_lines"))


def _staff_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "employees"), load_table(
        spark, data_dir, "departments"
    )


def _view_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "page_views"), load_table(
        spark, data_dir, "domain_codes"
    )
