"""Test running aggregates across range partitions against a pure-Python reference."""

from __future__ import annotations

from random import Random
from statistics import median

import pytest

from tabletrace.operators.ordered import (
    exact_medians,
    running_max,
    running_last,
    with_row_number,
    build_ordered_groups,
    running_sum,
)
from tests.support import assert_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

SCHEMA = "key STRING, place INT, value BIGINT"


def generate_skewed_rows(non_null_fraction: float) -> list[tuple]:
    rng = Random(3)
    return [
        (
            rng.choice(["hot"] * 12 + ["a", "z", f"solo{position}"]),
            position,
            rng.randint(-9, 9) if rng.random() < non_null_fraction else None,
        )
        for position in rng.sample(range(400), 400)
    ]


@pytest.mark.parametrize("share_with_value", [0.005, 0.8])
def test_running_aggregates_include_all_preceding_rows_in_group(
    spark, share_with_value
):
    rows = generate_skewed_rows(share_with_value)
    groups = build_ordered_groups(
        spark.createDataFrame(rows, SCHEMA), ["key"], ["place"]
    )
    result = groups.with_earlier(
        last=running_last("value"), sum=running_sum("value"), most=running_max("value")
    )
    expected = []
    for key, position, value in rows:
        preceding = [
            v for k, p, v in sorted(rows) if k == key and p < position and v is not None
        ]
        last = preceding[-1] if preceding else None
        expected.append(
            (key, position, value, last, sum(preceding), max(preceding, default=None))
        )
    assert_rows(result.rows, expected)


def test_skewed_group_is_split_across_partitions(spark):
    groups = build_ordered_groups(
        spark.createDataFrame(generate_skewed_rows(1), SCHEMA), ["key"], ["place"]
    )
    sizes = [row["count"] for row in groups.sliced.groupBy("_slice").count().collect()]
    assert max(sizes) < sum(sizes) / 2


def test_row_numbers_are_consecutive_with_ties(spark):
    keys = [row[:1] for row in generate_skewed_rows(1)]
    df = with_row_number(
        spark.createDataFrame(keys, "key STRING"), ["key"], "number", first=11
    )
    assert_rows(
        df,
        [(row_number, *key) for row_number, key in enumerate(sorted(keys), start=11)],
    )


def test_medians_are_exact(spark):
    rows = generate_skewed_rows(0.9) + [
        ("even", 0, 1),
        ("even", 1, 4),
        ("same", 0, 2),
        ("same", 1, 2),
    ]
    values_by_key = {
        key: [v for k, _, v in rows if k == key and v is not None] for key, _, _ in rows
    }
    assert_rows(
        exact_medians(spark.createDataFrame(rows, SCHEMA), "key", "value"),
        [
            (key, len(values), median(values))
            for key, values in values_by_key.items()
            if values
        ],
    )
