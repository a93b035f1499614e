"""Test lineage within individual plans against manually computed results."""

from __future__ import annotations

import json

import pytest

from tabletrace.history.current import column_formulas
from tabletrace.plans import direct, full, structure, usage, validation
from tabletrace.plans.distinct import deduplicate_plans
from tests.support import (
    assert_rows,
    call,
    copy_plan,
    plan,
    project,
    ref,
    refs,
    run,
    create_runs_df,
    scan,
    step,
)

TOTALS_PLAN = plan(
    "totals",
    step("o1", "Repartition", "o2", "dept_name total_sal", numPartitions=1),
    step(
        "o2",
        "Aggregate",
        "o3",
        "dept_name total_sal",
        groupingExpressions=refs("dept_name"),
        aggregateExpressions=refs("dept_name #total"),
    ),
    project("o3", "o4", "dept_name salary", "dept_name salary"),
    step(
        "o4",
        "Join",
        "o5 o6",
        "emp_dept salary dept_name dept_id",
        condition=ref("#same"),
    ),
    scan("o5", ["emp"], "emp_dept salary gender"),
    scan("o6", ["dept"], "dept_name dept_id"),
    functions=[
        call("#total", "alias", "#sum"),
        call("#sum", "sum", "salary"),
        call("#same", "equalto", "emp_dept dept_id"),
    ],
)

# SELECT x AS x1, x AS x2, y + z AS s, 'k' AS tag
EXPRESSIONS_PLAN = plan(
    "expressions",
    project("o1", "o2", "#x1 #x2 #s #tag", "x1 x2 s tag"),
    scan("o2", ["in1", "in2"], "x y z"),
    functions=[
        call("#x1", "alias", "x"),
        call("#x2", "alias", "x"),
        call("#s", "alias", "#add"),
        call("#add", "add", "y z"),
        call("#tag", "alias", "#k"),
    ],
    constants={"#k": "k"},
)

NO_PROJECTION_PLAN = plan(
    "copy", step("o1", "SubqueryAlias", "o2", "c"), scan("o2", ["views"], "c")
)

RENAME_CYCLE_PLAN = plan(
    "loop", project("o1", "o2", "b", "a"), project("o2", "o1", "a", "b")
)

UNION_PLAN = plan(
    "union",
    step("o1", "Union", "o2 o3", "u"),
    scan("o2", ["old"], "u"),
    scan("o3", ["new"], "v"),
)


@pytest.fixture(scope="module")
def runs(spark):
    plans = (
        TOTALS_PLAN,
        EXPRESSIONS_PLAN,
        NO_PROJECTION_PLAN,
        RENAME_CYCLE_PLAN,
        UNION_PLAN,
    )
    rows = [run(f"p{i}", document) for i, document in enumerate(plans)]
    return create_runs_df(spark, *rows, *rows[:2])


def select_lineage_edges(lineage_df):
    return lineage_df.select("target_column", "source_column", "source_dataset")


def build_rename_plan(width: int, depth: int) -> dict:
    def format_ids(prefix: str, level: int) -> str:
        return " ".join(f"{prefix}{level}_{column}" for column in range(width))

    levels = range(depth, 0, -1)
    return plan(
        "out",
        *(
            project(f"o{n}", f"o{n - 1}", format_ids("#", n), format_ids("c", n))
            for n in levels
        ),
        scan("o0", ["in"], format_ids("c", 0)),
        functions=[
            call(f"#{n}_{c}", "alias", f"c{n - 1}_{c}")
            for n in levels
            for c in range(width)
        ],
    )


def test_extracts_plan_components(spark):
    document = plan(
        "out/",
        project("o1", "o2", "#last y #nested surplus", "a y b"),
        project("unreached", "o2", "x", "c"),
        scan("o2", ["first", "second"], "x y"),
        scan("o3", ["later"], "y"),
        functions=[
            call("#last", "add", "x y #nested"),
            call("#nested", "alias", "#last"),
        ],
    )
    document["attributes"].append({"id": "x", "name": "renamed"})
    runs_df = create_runs_df(
        spark, run("p", document), run("p", document), run("q", None)
    )
    expected_names = [("x", "renamed"), *zip("aybc", "aybc", strict=True)]
    assert_rows(structure.attribute_names(runs_df).drop("plan_id"), expected_names)
    assert_rows(direct.expression_inputs(runs_df), [("p", "#last", "y")])
    assert_rows(
        structure.source_columns(runs_df), [("p", "x", "first"), ("p", "y", "later")]
    )
    assert_rows(
        structure.output_columns(runs_df),
        [("p", *pair, "out/") for pair in enumerate("ayb")],
    )
    edges_df = direct.projection_edges(runs_df).drop("plan_id")
    assert_rows(
        edges_df, [("o1", 0, "y", "a"), ("o1", 1, "y", "y"), ("o1", 2, None, "b")]
    )


def test_coverage_counts_columns_resolved_by_direct_and_full_lineage(runs):
    assert_rows(usage.lineage_coverage(runs), [("Daily Load", 5, 9, 3, 7, 4, 1 / 3)])


def test_direct_lineage_follows_only_renames(runs):
    assert_rows(
        select_lineage_edges(direct.column_lineage(runs)),
        [
            ("dept_name", "dept_name", "dept"),
            ("total_sal", "total_sal", None),
            ("x1", "x", "in1"),
            ("x2", "x", "in1"),
            ("s", None, None),
            ("tag", None, None),
            ("c", "c", None),
            ("a", None, None),
            ("u", "u", None),
        ],
    )


def test_full_lineage_finds_every_source(runs):
    multi_source_edges = [("x1", "x"), ("x2", "x"), ("s", "y"), ("s", "z")]
    assert_rows(
        select_lineage_edges(full.column_lineage_full(runs)),
        [
            ("dept_name", "dept_name", "dept"),
            ("total_sal", "salary", "emp"),
            *((*edge, path) for edge in multi_source_edges for path in ("in1", "in2")),
            ("tag", None, None),
            ("c", "c", "views"),
            ("a", None, None),
            ("u", "u", "old"),
            ("u", "v", "new"),
        ],
    )


def test_classifies_column_derivations(runs):
    derivations_df = full.column_derivation_kinds(runs).select(
        "target_column", "derivation"
    )
    assert dict(derivations_df.collect()) == {
        "dept_name": "copied",
        "total_sal": "aggregated",
        "x1": "renamed",
        "x2": "renamed",
        "s": "computed",
        "tag": "sourceless",
        "c": "copied",
        "a": "sourceless",
        "u": "renamed",
    }


def test_renders_column_formulas(runs):
    assert dict(column_formulas(runs).select("target_column", "formula").collect()) == {
        "dept_name": "dept_name",
        "total_sal": "sum(salary)",
        "x1": "x",
        "x2": "x",
        "s": "add(y,z)",
        "tag": "'k'",
        "c": "c",
        "a": None,
        "u": "u",
    }


def test_reports_source_column_usage(runs):
    assert_rows(
        usage.condition_lineage(runs).drop("plan_id"),
        [
            ("join", "emp_dept", "emp"),
            ("join", "dept_id", "dept"),
            ("group", "dept_name", "dept"),
        ],
    )
    assert_rows(
        usage.join_key_usage(runs), [("dept", "dept_id", "emp", "emp_dept", 1, 1)]
    )
    assert_rows(
        usage.unused_source_columns(runs).drop("last_read"), [("emp", "gender", 1)]
    )


def test_shared_operations_are_assigned_minimum_depth(spark):
    document = plan(
        "out",
        step("a", "Join", "b c", "x"),
        step("b", "Filter", "c a", "x"),
        step("c", "Sort", "missing", "x"),
        step("unreached", "Sort", "c", "x"),
    )
    depths_df = structure.upstream_operations(
        create_runs_df(spark, run("p", document))
    ).drop("plan_id")
    assert_rows(depths_df, [("a", 1), ("b", 2), ("c", 2), ("missing", 3)])


@pytest.mark.parametrize(("width", "depth"), [(1, 1), (2, 300), (1200, 2)])
def test_lineage_handles_wide_and_deep_plans(spark, width, depth):
    runs_df = create_runs_df(spark, run("p", build_rename_plan(width, depth)))
    expected = [(f"c{depth}_{column}", f"c0_{column}", "in") for column in range(width)]
    assert_rows(select_lineage_edges(direct.column_lineage(runs_df)), expected)
    assert_rows(select_lineage_edges(full.column_lineage_full(runs_df)), expected)
    formulas_df = column_formulas(runs_df).select("target_column", "formula")
    assert_rows(formulas_df, [edge[:2] for edge in expected])


def test_deduplicates_plans_that_differ_only_by_id(spark):
    rows = [
        run(f"p{i}", copy_plan(f"in{i % 2}", "out", plan_id=f"p{i}")) for i in range(6)
    ]
    assert deduplicate_plans(create_runs_df(spark, *rows)).count() == 2


def test_malformed_plans_are_rejected_with_raw_text(spark, tmp_path):
    # The malformed documents are synthetic test data.
    valid_json = json.dumps(copy_plan("in", "out"))
    malformed_documents = [
        None,
        "",
        valid_json[:-1],
        f"{valid_json} x",
        valid_json + ',"x":1',
        valid_json + ',"x":{}',
        f'{valid_json},"document":{valid_json}',
        valid_json + "}}",
        f"[{valid_json}]",
        valid_json.replace('"', "'"),
        '{"id":"a"}',
    ]
    rejects = [(f"bad{i}", text) for i, text in enumerate(malformed_documents)]
    runs_df = create_runs_df(
        spark, run("good", valid_json), *(run(*row) for row in rejects * 2)
    )
    lineage_df = direct.resolve_plans(runs_df, str(tmp_path / "rejects"))
    assert_rows(lineage_df, [("good", 0, "x", "in", "x", "out")])
    assert_rows(spark.read.parquet(str(tmp_path / "rejects")), rejects)


def test_plan_parsing_tolerates_unexpected_parameter_types(spark):
    custom_op = step("o2", "Custom", "o3", "x", condition="x > 1", projectList=7)
    document = plan(
        "out", project("o1", "o2", "x", "x"), custom_op, scan("o3", ["in"], "x")
    )
    lineage_df = direct.column_lineage(create_runs_df(spark, run("p", document)))
    assert_rows(select_lineage_edges(lineage_df), [("x", "x", "in")])


def test_invalid_plans_are_quarantined(spark, runs, tmp_path):
    errors_df = validation.validate_plans(runs, str(tmp_path / "quarantine"))
    assert_rows(errors_df, [("p3", "operation_loop")])
    (quarantined_row,) = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert json.loads(quarantined_row.plan_json) == RENAME_CYCLE_PLAN
