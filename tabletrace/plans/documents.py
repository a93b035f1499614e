"""Schema and parsing for JSON plan documents.

A plan describes one write. Its *scans* read files, its *steps* are all other operations, and both
output *attributes* (columns). Steps refer to attributes, *functions* and *constants* by id. Ids
are scoped to their plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabletrace.functions.arrays import coalesce_to_empty
from tabletrace.functions.json_text import parse_json_strict
from tabletrace.functions.paths import path_to_dataset
from tabletrace.operators.columns import with_columns_evaluated_once

_IDS_TYPE = "ARRAY<STRING>"
_REF_TYPE = "STRUCT<__attrId: STRING, __exprId: STRING>"
_PARAMS_TYPE = (
    f"STRUCT<projectList: ARRAY<{_REF_TYPE}>, aggregateExpressions: ARRAY<{_REF_TYPE}>, "
    f"groupingExpressions: ARRAY<{_REF_TYPE}>, condition: {_REF_TYPE}>"
)

# The arrays in a document: column name -> (JSON path, fields of the element struct).
_PLAN_PARTS = {
    "scans": (
        "operations.reads",
        f"id: STRING, inputSources: {_IDS_TYPE}, output: {_IDS_TYPE}",
    ),
    "steps": (
        "operations.other",
        f"id: STRING, name: STRING, childIds: {_IDS_TYPE}, output: {_IDS_TYPE}, params: {_PARAMS_TYPE}",
    ),
    "attributes": ("attributes", "id: STRING, name: STRING, dataType: STRING"),
    "functions": (
        "expressions.functions",
        f"id: STRING, name: STRING, childRefs: ARRAY<{_REF_TYPE}>",
    ),
    "constants": ("expressions.constants", "id: STRING, value: STRING"),
}

LINEAGE_PARTS = ("scans", "steps", "attributes", "functions")


def parse_plans(df: DataFrame, *parts: str, text: str = "plan_json") -> DataFrame:
    """Parse the requested `parts` of the documents in column `text`, keeping every row.

    Adds `output_source` (null unless the plan is readable), `dataset`, `write_children` and one
    array per part, which is empty if the document lacks that part. A plan is readable if it is
    a well-formed JSON object with an output path.
    """
    write_op = "plan.operations.write"
    return with_columns_evaluated_once(
        df, plan=parse_json_strict(text, _build_plan_schema(parts))
    ).selectExpr(
        "* EXCEPT (plan)",
        f"{write_op}.outputSource AS output_source",
        f"{path_to_dataset(f'{write_op}.outputSource')} AS dataset",
        f"{coalesce_to_empty(f'{write_op}.childIds')} AS write_children",
        *(
            f"{coalesce_to_empty(f'plan.{_PLAN_PARTS[part][0]}')} AS {part}"
            for part in parts
        ),
    )


def parse_readable_plans(df: DataFrame, *parts: str) -> DataFrame:
    """Apply `parse_plans` and filter out unreadable plans."""
    return parse_plans(df, *parts).where("output_source IS NOT NULL")


def output_source_sql(text: str) -> str:
    """Return SQL for a plan document's output path, or null if the plan is unreadable."""
    return f"{parse_json_strict(text, _build_plan_schema(()))}.operations.write.outputSource"


def select_per_run(plans: DataFrame, *exprs: str) -> DataFrame:
    """Select `plan_id` and the given SQL expressions, deduplicated by `plan_id`."""
    return plans.selectExpr("plan_id", *exprs).dropDuplicates(["plan_id"])


def explode_per_run(plans: DataFrame, struct_array: str) -> DataFrame:
    """Explode `struct_array` into distinct rows of `plan_id` plus the struct fields."""
    return plans.selectExpr("plan_id", f"inline({struct_array})").distinct()


def _build_plan_schema(parts: tuple[str, ...]) -> str:
    schema = {
        "operations": {"write": f"STRUCT<outputSource: STRING, childIds: {_IDS_TYPE}>"}
    }
    for part in parts:
        path, fields = _PLAN_PARTS[part]
        parent, _, name = path.rpartition(".")
        parent_schema = schema.setdefault(parent, {}) if parent else schema
        parent_schema[name] = f"ARRAY<STRUCT<{fields}>>"
    return _build_struct_type(schema)


def _build_struct_type(schema: dict) -> str:
    fields = (
        f"{name}: {data_type if isinstance(data_type, str) else _build_struct_type(data_type)}"
        for name, data_type in schema.items()
    )
    return f"STRUCT<{', '.join(fields)}>"
