"""End-to-end tests for the business jobs, from input files to output files."""

from __future__ import annotations

from datetime import date

from pyspark.sql.types import StructType

from tabletrace.jobs import csv_intake, page_views, salaries
from tabletrace.sources.csv_files import RECORD_DELIMITER, read_csv_columns, write_csv
from tabletrace.sources.feeds import (
    Feed,
    read_feed_lines,
    multiline_feed,
    write_multiline_feed,
)
from tabletrace.sources.tables import local_table
from tests.support import (
    assert_rows,
    at,
    command,
    read_sorted_lines,
    settings,
    write_file,
)

# Employee names and salaries are synthetic test data.
EMPLOYEES_CSV = (
    "emp_id,NAME,Dept_Id,gender,Salary\r\n"
    "1,Ada,1,F,2000000000\r\n2,Bo,1,,2000000000\r\n3,Cy,2,M,-1\r\n"
    "4,Di,9,F,5\r\n5,Ed,,M,6\r\n6,Fi,3,F,\r\n"
)
DEPARTMENTS_CSV = (
    'dept_name,dept_id\n"Ports, North",1\n Mills ,2\nMines,2\nYards,3\nIdle,4\n'
)
VIEWS_CSV = (
    "domain_code,count_views,total_response_size\n"
    "en,11,1001\nen,10,5000\nde,50,1000\nde,,5000\nxx,20,2000\n,30,3000\n"
)
DOMAINS_CSV = "d_code,d_name\nen,English\nde,German\n,Nameless\n"


def test_salary_job_overwrites_output_with_single_file(spark, tmp_path):
    output_dir = tmp_path / "totals"
    write_file(output_dir / "part-earlier.csv", "stale")
    inputs = write_file(tmp_path / "e.csv", EMPLOYEES_CSV), write_file(
        tmp_path / "d.csv", DEPARTMENTS_CSV
    )
    salaries.run_salary_job(spark, *inputs, str(output_dir))
    (part_file,) = output_dir.glob("part-*")
    header, *lines = part_file.read_text().splitlines()
    assert header == "dept_name,total_sal"
    assert sorted(lines) == [
        " Mills ,-1",
        '"Ports, North",4000000000',
        ",11",
        "Mines,-1",
        "Yards,",
    ]
    assert spark.table(salaries.STAFF_VIEW).columns == [
        "name",
        "gender",
        "dept_name",
        "salary",
    ]
    assert spark.sql(salaries.SALARY_TOTALS_SQL).count() == 5


def test_page_view_job_writes_both_outputs_without_headers(spark, tmp_path):
    inputs = write_file(tmp_path / "v.csv", VIEWS_CSV), write_file(
        tmp_path / "d.csv", DOMAINS_CSV
    )
    for _ in range(2):
        page_views.run_page_view_job(
            spark, *inputs, str(tmp_path / "a"), str(tmp_path / "b")
        )
    assert read_sorted_lines(tmp_path / "a") == ["11,English,en", "20,,", "30,,"]
    assert read_sorted_lines(tmp_path / "b") == ["11", "20", "30"]


def test_copy_job_infers_types_across_all_files(spark, tmp_path):
    write_file(
        tmp_path / "in/a.csv",
        'w,x,y,z\n007,007,TRUE,1.10\n\n  \n+7,"12,500",false\n,,,\n',
    )
    write_file(
        tmp_path / "in/b.csv", "W,X,Y,Z\n-0,+7,True,12345678901234567890.5,surplus\n"
    )
    write_file(tmp_path / "in/c.csv", "w,x,y,z\n")
    csv_intake.run_copy_job(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert read_sorted_lines(tmp_path / "out") == [
        ",,,",
        "0,+7,True,12345678901234567890.5",
        '7,"12,500",false,',
        "7,007,TRUE,1.10",
    ]


def test_malformed_numbers_are_reported_and_values_are_not_rounded(spark, tmp_path):
    raw_salaries = ["950.50", "1", "3000000000", "n/a", '"12,500"', "0.0000001,surplus"]
    lines = [f"{i},Ada,007,F,{salary}" for i, salary in enumerate(raw_salaries)]
    emp_path = write_file(
        tmp_path / "e.csv", "\n".join(["id,name,dept_id,gender,salary", *lines])
    )
    dept_path = write_file(tmp_path / "d.csv", "dept_name,dept_id\n001,7\n")
    command(spark, "salary-totals", emp_path, dept_path, tmp_path / "out")
    assert read_sorted_lines(tmp_path / "out") == [
        "001,3000000951.5000001",
        "dept_name,total_sal",
    ]
    assert_rows(
        spark.read.parquet(str(tmp_path / "out/_rejected/lines")),
        zip(
            [f"file:{emp_path}"] * 3,
            lines[3:],
            ["bad_number"] * 2 + ["field_count"],
            strict=True,
        ),
    )


def test_reconciliation_covers_every_input_file(spark, tmp_path):
    header = VIEWS_CSV.splitlines()[0]
    write_file(
        tmp_path / "v/a.csv",
        f"{header}\n007,11,1000.01\n7,+12,70970.50\n7,n/a,5000\n\t\n",
    )
    write_file(tmp_path / "v/b.csv", header.upper())
    inputs = (
        write_file(tmp_path / "e.csv", EMPLOYEES_CSV),
        write_file(tmp_path / "d.csv", DEPARTMENTS_CSV),
        tmp_path / "v",
        write_file(tmp_path / "codes.csv", "d_code,d_name\n7,Seven\n"),
    )
    for _ in range(2):
        command(spark, "reconcile", *inputs, tmp_path / "out")
    assert read_sorted_lines(tmp_path / "out/enriched") == ["11,,", "12,Seven,7"]
    assert read_sorted_lines(tmp_path / "out/account") == [
        f"employees,file:{tmp_path}/e.csv,6,0,7,2,4.000000009E9",
        "feed,file_path,n_lines,n_bad,n_rows,n_unmatched,control_total",
        f"page_views,file:{tmp_path}/v/a.csv,4,2,2,1,23.0",
        f"page_views,file:{tmp_path}/v/b.csv,0,0,0,0,0.0",
    ]
    rejected_df = spark.read.parquet(str(tmp_path / "out/bad_lines")).select(
        "line_text", "reason"
    )
    assert_rows(rejected_df, [("7,n/a,5000", "bad_number"), ("\t", "field_count")])


def test_large_file_is_split_across_partitions_with_one_header(spark, tmp_path):
    feed = Feed(write_file(tmp_path / "a.csv", "same,line\n" * 1000))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1001"}):
        df = read_feed_lines(spark, feed).selectExpr(
            "_is_header", "spark_partition_id() AS task"
        )
        counts = df.selectExpr(
            "count(1)", "count_if(_is_header)", "count(DISTINCT task)"
        ).first()
    assert counts == (1000, 1, 10)


def test_copy_job_preserves_backslashes_and_tab_only_line(spark, tmp_path):
    input_path = write_file(tmp_path / "a.csv", 'w,x\n"x\\\\y, z","\\""\n\t\n')
    csv_intake.run_copy_job(spark, input_path, str(tmp_path / "out"))
    copied_df = read_csv_columns(
        spark, str(tmp_path / "out"), dict.fromkeys("wx", "string")
    )
    assert_rows(copied_df, [("x\\\\y, z", '"'), ("\t", None)])


def test_infers_column_types(spark, tmp_path):
    path = write_file(
        tmp_path / "a.csv", "a,b.c,d,e,f\n1,1,1,1,\n-2,3000000000,2.5,NaN,\n"
    )
    inferred_types = list(csv_intake.infer_types(spark, Feed(path)).values())
    assert inferred_types == ["int", "bigint", "double", "string", "string"]


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    values = [
        " a ",
        "a,b",
        '"',
        'a"b',
        "\\",
        'a\\"',
        "a,\\",
        "a,\\\\b",
        "#a",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "数",
    ]
    rows = [(left, right) for left in [*values, None] for right in values]
    write_csv(
        spark.createDataFrame(rows, "one STRING, other STRING"), str(tmp_path / "out")
    )
    columns = {"one": "string", "other": "string"}
    assert_rows(
        read_csv_columns(
            spark, str(tmp_path / "out"), columns, record_end=RECORD_DELIMITER
        ),
        rows,
    )

    feed = multiline_feed(str(tmp_path / "feed"))
    write_multiline_feed(
        spark.createDataFrame(rows, "one STRING, other STRING"), feed.path
    )
    records_df = read_feed_lines(spark, feed).where("NOT _is_header")
    assert_rows(records_df.selectExpr("_fields[0]", "_fields[1]"), rows)


def test_malformed_lines_are_quarantined_with_raw_text(spark, tmp_path):
    lines = ["id,name", r'007,"a, \"b\""', "", "1", "1.0,x", "2147483648,x", ',""']
    rows = [
        ("f", line_number, "feed", line)
        for line_number, line in enumerate(lines, start=1)
    ]
    valid_path = str(tmp_path / "good")
    quarantine_path = str(tmp_path / "bad")
    schema = StructType.fromDDL("id INT, name STRING")
    csv_intake.load_lines(
        local_table(spark, "csv_lines", rows), schema, valid_path, quarantine_path
    )
    assert_rows(
        spark.read.parquet(valid_path), [("f", 2, 7, 'a, "b"'), ("f", 7, None, None)]
    )
    assert_rows(
        spark.read.parquet(quarantine_path).drop("file_path"),
        [
            (4, "1", "field_count"),
            (5, "1.0,x", "bad_number"),
            (6, "2147483648,x", "bad_number"),
        ],
    )


def test_daily_load_merges_late_arriving_views_and_is_idempotent(spark, tmp_path):
    def create_views_df(*hours):
        return local_table(
            spark, "page_views", [("en", "t", 20, 2000, h, at(days=9)) for h in hours]
        )

    domains_df = local_table(spark, "domain_codes", [("en", "English")])
    batches = {
        "01": create_views_df(at(days=-40), at(days=-1), None),
        "1": create_views_df(at(days=-1)),
        "none": create_views_df(),
    }
    path = str(tmp_path / "daily")
    for batch_id in ("01", "1", "none", "01"):
        page_views.load_daily_views(batches[batch_id], domains_df, path, batch_id)
    assert_rows(
        page_views.read_daily_views(spark, path),
        [
            (date(2025, 1, 20), "English", 1, 20, 2000),
            (date(2025, 2, 28), "English", 2, 40, 4000),
            (None, "English", 1, 20, 2000),
        ],
    )
