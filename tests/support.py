"""Test data builders and assertions that ignore row order."""

from __future__ import annotations

import json
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pytest

from tabletrace.cli import build_parser
from tabletrace.sources.tables import SCHEMAS, local_table

START = datetime(2025, 3, 1)


def at(**offset) -> datetime:
    return START + timedelta(**offset)


def ref(name: str) -> dict:
    """Build an expression reference if `name` starts with `#`, otherwise an attribute reference."""
    return {"__exprId": name} if name.startswith("#") else {"__attrId": name}


def scan(op_id: str, paths: list[str], output: str) -> dict:
    return {"id": op_id, "inputSources": paths, "output": output.split()}


def step(op_id: str, name: str, children: str, output: str, **params) -> dict:
    return {
        "id": op_id,
        "name": name,
        "childIds": children.split(),
        "output": output.split(),
        "params": params,
    }


def refs(names: str) -> list[dict]:
    return [ref(name) for name in names.split()]


def project(op_id: str, child: str, inputs: str, output: str) -> dict:
    return step(op_id, "Project", child, output, projectList=refs(inputs))


def call(expr_id: str, name: str, arguments: str) -> dict:
    return {"id": expr_id, "name": name, "childRefs": refs(arguments)}


def plan(
    target: str, *operations: dict, functions=(), constants=None, plan_id="p"
) -> dict:
    """Build a plan that writes its first operation's output. Attributes use their ids as names."""
    ids = dict.fromkeys(
        attr_id for operation in operations for attr_id in operation["output"]
    )
    return {
        "id": plan_id,
        "operations": {
            "write": {
                "outputSource": target,
                "childIds": [op["id"] for op in operations[:1]],
            },
            "reads": [op for op in operations if "inputSources" in op],
            "other": [op for op in operations if "inputSources" not in op],
        },
        "attributes": [
            {"id": name, "name": name, "dataType": "string"} for name in ids
        ],
        "expressions": {
            "functions": list(functions),
            "constants": [
                {"id": key, "value": value} for key, value in (constants or {}).items()
            ],
        },
    }


def copy_plan(source: str, target: str, columns: str = "x", plan_id: str = "p") -> dict:
    operations = (project("top", "in", columns, columns), scan("in", [source], columns))
    return plan(target, *operations, plan_id=plan_id)


def to_json_text(document) -> str | None:
    return (
        document
        if document is None or isinstance(document, str)
        else json.dumps(document)
    )


def run(
    plan_id: str, document, ts=START, job="Daily Load", label=None, launch="app-7"
) -> tuple:
    """Build a `plan_runs` row."""
    return (plan_id, job, label, launch, ts, ts, to_json_text(document))


def message(
    seq: int, kind: str, plan_id, payload=None, sent_at=START, launch="app-7"
) -> tuple:
    """Build a `recorder_messages` row."""
    return (launch, seq, kind, plan_id, sent_at, sent_at, to_json_text(payload))


def create_runs_df(spark, *rows: tuple):
    return local_table(spark, "plan_runs", rows)


def create_messages_df(spark, *rows: tuple):
    return local_table(spark, "recorder_messages", rows)


def write_file(path: Path, content) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(to_json_text(content), encoding="utf-8", newline="")
    return str(path)


def command(spark, *arguments) -> None:
    options = build_parser().parse_args([str(argument) for argument in arguments])
    options.run(spark, options)


def read_sorted_lines(directory: Path) -> list[str]:
    """Return the sorted lines of all part files in a directory and its partitions."""
    part_files = [*directory.glob("part-*"), *directory.glob("*=*/part-*")]
    return sorted(
        line for path in part_files for line in path.read_text("utf-8").splitlines()
    )


def assert_rows(df, expected) -> None:
    assert Counter(map(tuple, df.collect())) == Counter(expected)


def connect_duckdb(data_dir: str):
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def assert_matches_sql(df, sql: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the DuckDB result, with a tolerance for doubles."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert expected.num_rows > 0
    sort_keys = [(name, "ascending") for name in actual.column_names]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, dtype in df.dtypes:
        expected_col = expected[name].to_pylist()
        expected_col = (
            pytest.approx(expected_col, rel=1e-8) if dtype == "double" else expected_col
        )
        assert actual[name].to_pylist() == expected_col, name


@contextmanager
def settings(spark, values: dict[str, str]):
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)
