"""Tests for plan versioning, version diffs and the persisted current lineage table."""

from __future__ import annotations

import json

import pytest

from tabletrace.history import queries
from tabletrace.history.changes import diff_plan_versions
from tabletrace.history.current import CurrentLineage
from tabletrace.history.versions import plan_versions
from tabletrace.plain_sql import load_duckdb_sql
from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    call,
    copy_plan,
    plan,
    project,
    ref,
    run,
    create_runs_df,
    scan,
    step,
)


def create_daily_runs_df(spark, *documents):
    return create_runs_df(
        spark, *(run(f"p{n}", doc, at(days=n)) for n, doc in enumerate(documents))
    )


def test_versions_compare_json_values(spark):
    def make_plan(**params) -> dict:
        return plan("out", step("o1", "Sort", "", "größe", **params))

    runs_df = create_daily_runs_df(
        spark,
        make_plan(a=1, b='"x":null'),
        make_plan(a=1, b=""),
        json.dumps(
            make_plan(z=None, b='"x":null', y=None, a=1.0, A=None),
            indent=1,
            ensure_ascii=False,
        ),
        make_plan(a=[1, None], b=""),
        make_plan(A=None, B=None, a=1, b="") | {"id": "another", "note": 1},
    )
    versions_df = plan_versions(runs_df).select("version_no", "first_plan_id", "n_runs")
    assert_rows(versions_df, [(1, "p0", 2), (2, "p1", 2), (3, "p3", 1)])


def test_plan_diff_compares_by_content_not_id(spark):
    def make_plan(threshold: str, columns: str, *, with_sort: bool) -> str:
        operations = [
            step("o0", "Sort", "o1", columns, nullsFirst=True),
            project("o1", "o2", columns, columns),
            step("o2", "Filter", "o3", "x y z", condition=ref("#above")),
            scan("o3", ["in"], "x y z"),
        ]
        functions = [call("#above", "greaterthan", "x #limit")]
        selected_ops = operations if with_sort else operations[1:]
        return json.dumps(
            plan(
                "out",
                *selected_ops,
                functions=functions,
                constants={"#limit": threshold},
            )
        )

    second_plan = make_plan("20", "x z", with_sort=True)
    runs_df = create_daily_runs_df(
        spark,
        make_plan("10", "x y", with_sort=False),
        second_plan,
        second_plan.replace("o2", "o9"),
    )
    assert_rows(
        diff_plan_versions(runs_df).drop(
            "dataset", "plan_id", "previous_plan_id", "ts"
        ),
        [
            (
                2,
                "operation",
                "Filter",
                "altered",
                "greaterthan(x,'10')",
                "greaterthan(x,'20')",
            ),
            (2, "operation", "Project", "altered", "x, y", "x, z"),
            (2, "operation", "Sort", "added", None, "nullsFirst=true"),
            (2, "column", "y", "removed", "y: string", None),
            (2, "column", "z", "added", None, "z: string"),
            (3, "plan", None, "restated", None, None),
        ],
    )


def test_every_version_after_first_has_diff(spark, data_dir):
    key_cols = ("dataset", "version_no")
    later_versions = (
        queries.plan_versions(spark, data_dir)
        .where("version_no > 1")
        .select(*key_cols)
        .collect()
    )
    diffed_versions_df = (
        queries.plan_change_explanation(spark, data_dir).select(*key_cols).distinct()
    )
    assert_rows(diffed_versions_df, map(tuple, later_versions))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name", ["lineage_history", "overwrite_conflicts", "broken_column_reads"]
)
def test_results_do_not_depend_on_partitioning(spark, data_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, data_dir), load_duckdb_sql(name), data_dir
    )


def test_current_lineage_handles_out_of_order_and_replayed_batches(spark, tmp_path):
    older = [run("a1", copy_plan("in", "a", "x y")), run("b1", copy_plan("in", "b"))]
    newer = [
        run("a2", copy_plan("in", "a/", "y"), at(days=1)),
        run("b2", plan("b"), at(days=1)),
    ]
    table = CurrentLineage(spark, str(tmp_path / "lineage"))
    for batch in (newer, older, [], newer):
        table.load(create_runs_df(spark, *batch))
        assert_rows(table.read(), [("a", "a2", at(days=1), 0, "y", "y", "in")])


def test_small_batch_does_not_rewrite_files_of_other_datasets(spark, tmp_path):
    def create_batch_df(n_datasets: int, day: int):
        rows = (
            run(f"{day}-{n}", copy_plan("in", f"d{n}"), at(days=day))
            for n in range(n_datasets)
        )
        return create_runs_df(spark, *rows)

    table = CurrentLineage(spark, str(tmp_path))
    table.load(create_batch_df(2000, day=0))
    files_before = set(tmp_path.rglob("part-*"))
    table.load(create_batch_df(30, day=1))
    files_after = set(tmp_path.rglob("part-*"))
    assert files_before < files_after
    assert spark.read.parquet(*map(str, files_after - files_before)).count() == 30
    assert_rows(
        table.read().groupBy("ts").count(), [(at(days=0), 1970), (at(days=1), 30)]
    )


def test_plan_diff_avoids_exponential_expression_expansion(spark):
    def make_plan(first_function: str) -> dict:
        steps = [project(f"o{n + 1}", f"o{n}", f"#{n}", f"x{n + 1}") for n in range(60)]
        functions = [
            call(f"#{n}", "add" if n else first_function, f"x{n} x{n}")
            for n in range(60)
        ]
        return plan(
            "out", *reversed(steps), scan("o0", ["in"], "x0"), functions=functions
        )

    changes = diff_plan_versions(
        create_daily_runs_df(spark, make_plan("add"), make_plan("times"))
    ).collect()
    assert {change.change_kind for change in changes} == {"altered"}
    assert sorted(change.element for change in changes) == sorted(
        f"x{n}" for n in range(1, 61)
    )
    assert max(len(change.new_definition) for change in changes) < 70
    (root_change,) = (change for change in changes if change.element == "x1")
    assert root_change.old_definition.endswith(" = add(x0,x0)")
    assert root_change.new_definition.endswith(" = times(x0,x0)")
