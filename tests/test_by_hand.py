"""Check each analysis against hand-computed results for a small synthetic run history.

Job `Load` writes `a` from `raw` on days 0 and 4, the second time without column y and with x as an
integer. Job `Mart` writes `b` from `a` on days 1 and 5, and `Report` writes `c` from `b` on day 2.
On day 3 job `Rogue` overwrites `b` from `c`. The run on day 1 fails.
"""

from __future__ import annotations

import json

import pyarrow.parquet
import pytest

from tabletrace.catalogue import QUERIES
from tabletrace.history.repeats import repeated_computations
from tabletrace.monitoring.summaries import find_duration_outliers
from tabletrace.recorders.stored import SIDECAR_NAME
from tabletrace.sources.tables import local_table
from tests.support import (
    assert_rows,
    at,
    call,
    copy_plan,
    message,
    create_messages_df,
    plan,
    ref,
    run,
    create_runs_df,
    scan,
    step,
)

DAYS = [at(days=day) for day in range(6)]
DAY_MS = 86_400_000
START_MS = 1_740_787_200_000

TYPE_CHANGE_PLAN = copy_plan("raw", "a/") | {
    "attributes": [{"id": "x", "name": "X", "dataType": "int"}]
}
RUNS = [
    run("r0", copy_plan("raw", "a", "x y"), DAYS[0], "Load"),
    run("r1", copy_plan("a", "b", "y"), DAYS[1], "Mart"),
    run("r2", copy_plan("b/", "c", "y"), DAYS[2], "Report"),
    run("r3", copy_plan("c", "b", "y"), DAYS[3], "Rogue"),
    run("r4", TYPE_CHANGE_PLAN, DAYS[4], "Load"),
    run("r5", copy_plan("a", "b", "x y"), DAYS[5], "Mart"),
    run("cut", "{", DAYS[0], "Load", launch="app-8"),
]


def make_sidecar_row(
    dataset_dir: str, target: str | None, timestamp_ms: int = START_MS
) -> tuple:
    content = {
        "executionPlan": plan(target),
        "executionEvent": {"timestamp": timestamp_ms},
    }
    return (f"{dataset_dir}/{SIDECAR_NAME}", DAYS[0], json.dumps(content))


TABLES = {
    "plan_runs": RUNS + RUNS[:2],
    "recorder_messages": [
        message(1, "plan", "r0"),
        message(2, "event", "r0", {"extra": {"writeMetrics": {"numOutputRows": 9}}}),
        message(3, "event", "r0", {"error": "too late to count"}),
        message(4, "plan", "r1"),
        message(5, "event", "r1", {"error": "disk full"}),
        message(6, "plan", "r2", sent_at=DAYS[2]),
    ],
    "lineage_files": [
        (
            "log",
            DAYS[0],
            json.dumps(
                [
                    {"lineage": plan(name), "timestamp": "2025-03-01 00:00:00.5"}
                    for name in "ab"
                ]
            ),
        ),
        make_sidecar_row("a", "a/", START_MS + 5),
        make_sidecar_row("b", "b", START_MS + 4),
        make_sidecar_row("c", "c"),
        make_sidecar_row("d", "a"),
        make_sidecar_row("e", None),
    ],
    "employees": [(1, "Ada", -1, 2020, 1, "F", 10), (2, "Bo", 1, 2021, 9, "M", 20)],
    "departments": [("Mills", 1), ("Mines", 1), ("Idle", 2), ("Lost", None)],
    "page_views": [
        ("en", "t", 11, 2000, None, DAYS[0]),
        ("EN", "t", 5, None, None, DAYS[0]),
    ],
    "domain_codes": [("en", "English")],
    "csv_lines": [
        (file, line_no, "feed", line)
        for file, lines in {
            "f": ["m,n", "1,x", " ", "007,"],
            "g": ["M,N", "2.5,3"],
        }.items()
        for line_no, line in enumerate(lines, start=1)
    ],
}

EXPECTED = {
    "table_alias": [(1, 1, 1), (1, 1, 1), (2, 9, None)],
    "rename_columns": [("en", 11, 2000), ("EN", 5, None)],
    "sql_left_join": [(11, "en", "English"), (5, None, None)],
    "literal_column": [
        ("Ada", "F", 1, 1, "Mills", 10, "Example Org"),
        ("Ada", "F", 1, 1, "Mines", 10, "Example Org"),
        ("Bo", "M", 9, None, None, 20, "Example Org"),
    ],
    "lookup_match_audit": [
        ("departments", "1", "multiplied", 1, 2),
        ("departments", "2", "unused", 0, 1),
        ("departments", "9", "unmatched", 1, 0),
        ("domain_codes", "EN", "unmatched", 1, 0),
    ],
    "csv_schema_inference": [
        ("f", 0, "feed", "m", 2, "int", "double"),
        ("f", 1, "feed", "n", 1, "string", "string"),
        ("g", 0, "feed", "M", 1, "double", "double"),
        ("g", 1, "feed", "N", 1, "int", "string"),
    ],
    "sidecar_audit": [
        (f"a/{SIDECAR_NAME}", "a", at(milliseconds=5), "current"),
        (f"b/{SIDECAR_NAME}", "b", at(milliseconds=5), "stale"),
        (f"c/{SIDECAR_NAME}", "c", None, "unverified"),
        (f"d/{SIDECAR_NAME}", "d", None, "misplaced"),
        (f"e/{SIDECAR_NAME}", "e", None, "unreadable"),
    ],
    "dataset_dependencies": [
        ("raw", "a", 2, DAYS[0], DAYS[4], True),
        ("a", "b", 2, DAYS[1], DAYS[5], True),
        ("b", "c", 1, DAYS[2], DAYS[2], True),
        ("c", "b", 1, DAYS[3], DAYS[3], False),
    ],
    "stale_datasets": [("c", DAYS[2], 1, "b", DAYS[5])],
    "run_input_provenance": [
        ("r0", "raw", None, None),
        ("r1", "a", "r0", DAY_MS),
        ("r2", "b", "r1", DAY_MS),
        ("r3", "c", "r2", DAY_MS),
        ("r4", "raw", None, None),
        ("r5", "a", "r4", DAY_MS),
    ],
    "overwrite_conflicts": [
        ("b", "r3", "Rogue", "r1", "Mart", 2 * DAY_MS, True),
        ("b", "r5", "Mart", "r3", "Rogue", 2 * DAY_MS, False),
    ],
    "broken_column_reads": [
        ("r5", "a", "x", "r4", "type_differs", "string", "int"),
        ("r5", "a", "y", "r4", "missing", "string", None),
    ],
    "schema_drift": [
        ("a", "r4", DAYS[4], "x", "retyped", "string", "int"),
        ("a", "r4", DAYS[4], "y", "removed", "string", None),
        ("b", "r5", DAYS[5], "x", "added", None, "string"),
    ],
    "lineage_history": [
        ("a", "x", "raw", "x", "r0", DAYS[0], None, 2),
        ("a", "y", "raw", "y", "r0", DAYS[0], DAYS[4], 1),
        ("b", "y", "a", "y", "r1", DAYS[1], DAYS[3], 1),
        ("b", "y", "c", "y", "r3", DAYS[3], DAYS[5], 1),
        ("b", "y", "a", "y", "r5", DAYS[5], None, 1),
        ("b", "x", "a", "x", "r5", DAYS[5], None, 1),
        ("c", "y", "b", "y", "r2", DAYS[2], None, 1),
    ],
    "application_summary": [("app-7", 3, 2, 1, 1, 1, True, DAYS[0], DAYS[2])],
    "daily_run_summary": [
        ("20250301", "Load", 2, 2, 1, 1, 0, 1, 9),
        ("20250302", "Mart", 1, 1, 0, 1, 1, 0, 0),
        ("20250303", "Report", 1, 1, 0, 1, 0, 1, 0),
        ("20250304", "Rogue", 1, 1, 0, 1, 0, 1, 0),
        ("20250305", "Load", 1, 1, 0, 1, 0, 1, 0),
        ("20250306", "Mart", 1, 1, 0, 1, 0, 1, 0),
    ],
    "downstream_impact": [
        ("raw", "a", 1),
        ("raw", "b", 2),
        ("raw", "c", 3),
        ("a", "b", 1),
        ("a", "c", 2),
        ("b", "c", 1),
    ],
    "dependency_cycles": [("b", "b", 2), ("c", "b", 2)],
    "rebuild_order": [("raw", "raw", 0), ("a", "a", 1), ("b", "b", 2), ("c", "c", 3)],
    "lineage_components": [(name, "a", 4) for name in ("raw", "a", "b", "c")],
    "end_to_end_column_lineage": [
        ("a", "x", "raw", "x", 1),
        ("b", "x", "raw", "x", 2),
        ("b", "y", "a", "y", 1),
        ("c", "y", "a", "y", 2),
    ],
    "failed_run_fallout": [
        ("r1", "b", 0, "r1", False),
        ("r2", "c", 1, "r1", True),
        ("r3", "b", 2, "r1", False),
    ],
    "dataset_audit_trail": [
        ("a", "r4", "a", DAYS[4], 0, False),
        ("b", "r5", "b", DAYS[5], 0, False),
        ("b", "r4", "a", DAYS[4], 1, False),
        ("c", "r2", "c", DAYS[2], 0, False),
        ("c", "r1", "b", DAYS[1], 1, True),
        ("c", "r0", "a", DAYS[0], 2, True),
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("by-hand")
    for name, rows in TABLES.items():
        pyarrow.parquet.write_table(
            local_table(spark, name, rows).toArrow(), path / f"{name}.parquet"
        )
    return str(path)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, folder, name):
    assert_rows(QUERIES[name](spark, folder), EXPECTED[name])


def test_outliers_exceed_three_times_median_of_at_least_five_runs(spark):
    durations = {"a": [1, 2, 4, 6, 15, 16, 0], "b": [1, 1, 1, 99]}
    timed_runs = [
        (f"{name}{n}", name, ns)
        for name, values in durations.items()
        for n, ns in enumerate(values)
    ]
    runs_df = create_runs_df(
        spark, *(run(plan_id, plan(name)) for plan_id, name, _ in timed_runs)
    )
    events = (
        message(seq, "event", row[0], {"durationNs": row[2]})
        for seq, row in enumerate(timed_runs)
    )
    assert_rows(
        find_duration_outliers(runs_df, create_messages_df(spark, *events)),
        [("a5", "a", 16, 5, 3.2)],
    )


def test_repeated_computations_match_by_content_not_id(spark):
    def make_join_plan(
        target, arguments="k j #one", paths=("l",), children="o1 o2", how="inner"
    ) -> str:
        operations = [
            step("o0", "Join", children, "k v j", condition=ref("#on"), joinType=how),
            scan("o1", list(paths), "k v"),
            scan("o2", ["r"], "j"),
        ]
        if "o3" in children:
            operations.append(step("o3", "SubqueryAlias", "o1", "k v", alias="t"))
        functions = [call("#on", "equalto", arguments)]
        return json.dumps(
            plan(
                target,
                *operations,
                functions=functions,
                constants={"#one": "1", "#two": "2"},
            )
        )

    matching_plans = [
        make_join_plan("plain"),
        make_join_plan("renumbered")
        .replace("o0", "o9")
        .replace("#on", "#x")
        .replace('"k"', '"K"'),
        make_join_plan("aliased", paths=("l/", "l"), children="o3 o2"),
    ]
    non_matching_plans = [
        make_join_plan("other_column", "v j #one"),
        make_join_plan("other_constant", "k j #two"),
        make_join_plan("other_input", paths=("L",)),
        make_join_plan("other_order", children="o2 o1"),
        make_join_plan("other_setting", how="left"),
        *(make_join_plan(f"unknown{n}", "k nowhere") for n in range(2)),
        *(make_join_plan(f"looping{n}", "k #on") for n in range(2)),
        *(make_join_plan(f"defective{n}", paths=()) for n in range(2)),
    ]
    runs_df = create_runs_df(
        spark,
        *(
            run(f"p{n}", text)
            for n, text in enumerate(matching_plans + non_matching_plans)
        ),
    )
    expected_ops = [("plain", "o0"), ("renumbered", "o9"), ("aliased", "o0")]
    assert_rows(
        repeated_computations(runs_df),
        [(*op, "Join", 3, "aliased") for op in expected_ops],
    )
