"""Test physical plan properties that cannot be verified from query results alone."""

from __future__ import annotations

import json
import re

import pytest

from tabletrace.catalogue import QUERIES
from tabletrace.operators.joins import prepare_join_side
from tabletrace.plans.direct import column_lineage
from tabletrace.recorders.pairing import get_event_verdicts
from tabletrace.sources.tables import load_table
from tests.support import copy_plan, settings


@pytest.fixture
def explain(capsys):
    def get_physical_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir, explain):
    plan = explain(QUERIES["left_join"](spark, data_dir))
    assert "GreaterThan(total_response_size,1000), GreaterThan(count_views,10)" in plan
    assert "view_hour" not in plan


def test_salary_totals_read_two_columns(spark, data_dir, explain):
    assert "struct<dept_id:bigint,salary:int>" in explain(
        QUERIES["sql_group_sum"](spark, data_dir)
    )


def test_quantiles_do_not_read_plan_json(spark, data_dir, explain):
    assert "plan_json" not in explain(
        QUERIES["approx_run_duration_quantiles"](spark, data_dir)
    )


@pytest.mark.parametrize(
    "name", ["column_lineage_full", "lineage_coverage", "dataset_catalog"]
)
def test_plans_are_parsed_once_without_python_udfs(spark, data_dir, explain, name):
    plan = explain(QUERIES[name](spark, data_dir))
    assert plan.count("from_json(") == 1
    assert "Python" not in plan


@pytest.mark.parametrize(("n_rows", "is_broadcast"), [(10, True), (1000, False)])
def test_join_side_is_broadcast_only_below_size_threshold(
    spark, explain, n_rows, is_broadcast
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        right_df = prepare_join_side(
            spark.range(n_rows).selectExpr("id", "repeat('x', 100) AS text")
        )
        assert (
            "Broadcast" in explain(spark.range(10**6).join(right_df, "id"))
        ) == is_broadcast


@pytest.mark.usefixtures("as_if_large")
def test_lineage_uses_skew_join_when_most_runs_share_a_plan(spark, explain):
    template = json.dumps(copy_plan("in", "%s"))
    runs_df = spark.range(20_000).selectExpr(
        "md5(string(id)) AS plan_id",
        f"format_string('{template}', IF(id < 50, id, 0)) AS plan_json",
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        lineage_df = column_lineage(runs_df)
        assert len(lineage_df.collect()) == 20_000
        assert "skew=true" in explain(lineage_df)


@pytest.mark.parametrize(
    "name", ["attribute_names", "expression_inputs", "source_columns", "output_columns"]
)
def test_plan_component_queries_use_one_scan_and_one_shuffle(
    spark, data_dir, explain, name
):
    nodes = re.findall(
        r"^\(\d+\) (\w+)", explain(QUERIES[name](spark, data_dir)), re.MULTILINE
    )
    assert (nodes.count("Scan"), nodes.count("Exchange")) == (1, 1)


@pytest.mark.usefixtures("either_size")
def test_pairing_shuffles_rows_once_and_evaluates_each_window_once(
    spark, data_dir, explain
):
    plan = explain(get_event_verdicts(load_table(spark, data_dir, "recorder_messages")))
    nodes = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    unaggregated_shuffle_inputs = [
        child
        for grandchild, child, node in zip(nodes, nodes[1:], nodes[2:], strict=False)
        if node == "Exchange" and "Aggregate" not in grandchild + child
    ]
    assert len(unaggregated_shuffle_inputs) == 1
    assert len(re.findall(r"windowspecdefinition\(_slice", plan)) == 2
