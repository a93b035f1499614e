"""Test repeated computation detection against subplan fingerprints computed in pure Python."""

from __future__ import annotations

import json
from collections import defaultdict
from contextlib import suppress
from functools import cache

from tabletrace.history.queries import repeated_computations
from tabletrace.plain_sql import with_dependencies
from tests.support import assert_rows, connect_duckdb

VALID_CURRENT_PLANS_SQL = """-- uses: ordered_runs, plan_validation
SELECT DISTINCT dataset, plan_json FROM ordered_runs JOIN plan_runs USING (plan_id)
ANTI JOIN plan_validation USING (plan_id) WHERE is_current"""


def index_by_id(parent: dict | None, key: str) -> dict[str, dict]:
    return {entry["id"]: entry for entry in (parent or {}).get(key) or []}


def iter_computations(document: dict):
    """Yield `(op_id, name, fingerprint)` for each join or aggregate whose references all resolve."""
    scans, transforms = (
        index_by_id(document["operations"], key) for key in ("reads", "other")
    )
    functions = index_by_id(document.get("expressions"), "functions")
    constants = index_by_id(document.get("expressions"), "constants")
    attributes = index_by_id(document, "attributes")

    def resolve_refs(value, columns: list[str]):
        if isinstance(value, list):
            return [resolve_refs(item, columns) for item in value]
        if not isinstance(value, dict):
            return value
        if value.get("__attrId") is not None:
            return "column", columns.index(value["__attrId"])
        if value.get("__exprId") in constants:
            return "constant", constants[value["__exprId"]].get("value")
        if value.get("__exprId") is not None:
            function = functions[value["__exprId"]]
            return (
                "call",
                function.get("name"),
                resolve_refs(function.get("childRefs") or [], columns),
            )
        return {key: resolve_refs(item, columns) for key, item in sorted(value.items())}

    @cache
    def compute_fingerprint(op_id: str) -> int:
        if op_id in scans:
            datasets = frozenset(
                path.removesuffix("/") for path in scans[op_id]["inputSources"]
            )
            names = (
                attributes[column].get("name")
                for column in scans[op_id].get("output") or []
            )
            return hash((datasets, *(name and name.lower() for name in names)))
        operation = transforms[op_id]
        children = operation.get("childIds") or []
        if operation.get("name") == "SubqueryAlias" and len(children) == 1:
            return compute_fingerprint(children[0])
        columns = sum(
            ((scans | transforms)[child].get("output") or [] for child in children), []
        )
        params = json.dumps(resolve_refs(operation.get("params"), columns))
        return hash(
            (operation.get("name"), params, *map(compute_fingerprint, children))
        )

    for op_id, operation in transforms.items():
        if operation.get("name") in ("Join", "Aggregate"):
            with suppress(KeyError, ValueError, RecursionError):
                yield op_id, operation["name"], compute_fingerprint(op_id)


def test_repeated_computations_match_reference_on_sample_data(spark, large_data_dir):
    occurrences_by_fingerprint = defaultdict(list)
    with connect_duckdb(large_data_dir) as connection:
        for dataset, plan_json in connection.sql(
            with_dependencies(VALID_CURRENT_PLANS_SQL)
        ).fetchall():
            for op_id, name, fingerprint in iter_computations(json.loads(plan_json)):
                occurrences_by_fingerprint[fingerprint].append((dataset, op_id, name))
    expected = [
        (*occurrence, len(datasets), min(datasets))
        for occurrences in occurrences_by_fingerprint.values()
        if len(datasets := {occurrence[0] for occurrence in occurrences}) > 1
        for occurrence in occurrences
    ]
    assert expected
    assert_rows(repeated_computations(spark, large_data_dir), expected)
