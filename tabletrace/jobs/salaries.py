"""Salary aggregations by department and by reporting hierarchy."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletrace.functions.csv_text import DECIMAL_TYPE, parse_number
from tabletrace.operators.columns import grouped, last_per_key
from tabletrace.operators.hierarchy import aggregate_descendants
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

STAFF_VIEW = "staff"
SALARY_TOTALS_SQL = f"""
    SELECT sum(Salary) AS total_sal, dept_name FROM {STAFF_VIEW} GROUP BY dept_name"""


def join_departments(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Left join employees to departments on `dept_id`.

    Both join keys are kept, as `employee.dept_id` and `department.dept_id`. The join has no hint:
    Spark broadcasts the departments if they are small enough, and otherwise splits skewed
    partitions.
    """
    join_condition = F.expr("employee.dept_id = department.dept_id")
    return employees.alias("employee").join(
        departments.alias("department"), join_condition, "left"
    )


def build_staff(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Return `(name, gender, dept_name, salary)` for each row of `join_departments`."""
    return join_departments(employees, departments).select(
        "employee.name", "employee.gender", "department.dept_name", "employee.salary"
    )


def build_staff_listing(
    employees: DataFrame, departments: DataFrame, org_name: str
) -> DataFrame:
    """Return the staff with both department join keys and a literal `org_name` column."""
    listing_df = join_departments(employees, departments).selectExpr(
        "name",
        "gender",
        "employee.dept_id AS emp_dept_id",
        "department.dept_id",
        "dept_name",
        "salary",
    )
    return listing_df.withColumn("org_name", F.lit(org_name))


def salary_totals(staff_df: DataFrame, dimension: str = "dept_name") -> DataFrame:
    """Sum salaries by `dimension` as `total_sal`. Nulls form their own group."""
    return grouped(staff_df, [dimension], total_sal="sum(salary)")


def validate_employee_feed(spark: SparkSession, feed: Feed) -> DataFrame:
    """Validate the lines of an employee feed with `validate_feed`. Salaries are never rounded."""
    numeric_types = {"dept_id": "bigint", "salary": DECIMAL_TYPE}
    return validate_feed(spark, feed, ["name", "gender"], numeric_types)


def read_departments(
    spark: SparkSession, path: str, record_delimiter: str | None = None
) -> DataFrame:
    """Read the department lookup with names as strings. Non-integer IDs match no employee."""
    departments = read_lookup(spark, path, record_delimiter)
    return departments.withColumn("dept_id", F.expr(parse_number("dept_id", "bigint")))


def write_totals(
    employees: DataFrame,
    departments: DataFrame,
    path: str,
    write: Callable[..., None] = write_csv,
) -> None:
    """Write `salary_totals` as one file, and register the joined rows as temp view `STAFF_VIEW`."""
    staff_df = build_staff(employees, departments)
    staff_df.createOrReplaceTempView(STAFF_VIEW)
    write(salary_totals(staff_df), path, header=True, single_file=True)


def run_salary_job(
    spark: SparkSession,
    employees: Feed | str,
    departments_path: str,
    output_path: str,
    reject_path: str | None = None,
    lookup_record_end: str | None = None,
    write: Callable[..., None] = write_csv,
) -> None:
    """Sum salaries per department name from two CSV inputs into one CSV file with a header.

    A line with a malformed number or the wrong field count still contributes its valid fields. It
    is also written to `reject_path`, which defaults to a hidden directory under the output path.
    Pass a tracked `write` to record the job's lineage.
    """
    feed = as_feed(employees)
    output_path = require_path(output_path, "output path")
    departments = read_departments(spark, departments_path, lookup_record_end)
    with cached(validate_employee_feed(spark, feed)) as lines:
        write_totals(select_feed_records(lines, feed), departments, output_path, write)
        write_bad_lines(lines, reject_path or f"{output_path}/_rejected/lines")


def payroll_by_manager(employees: DataFrame) -> DataFrame:
    """Return `(emp_id, n_direct, n_reports, depth, total_sal)` over each manager's full subtree.

    Employees are deduplicated by keeping the row with the highest salary, breaking ties by the
    highest manager ID.
    """
    nodes = employees.where("emp_id IS NOT NULL").selectExpr(
        "emp_id AS node", "manager_id AS parent", "salary AS amount"
    )
    return aggregate_descendants(
        last_per_key(nodes, ["node"], ["amount", "parent"])
    ).selectExpr(
        "node AS emp_id",
        "n_children AS n_direct",
        "n_beneath AS n_reports",
        "int(depth) AS depth",
        "total AS total_sal",
    )
