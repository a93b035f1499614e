"""Convert the logical plan of a DataFrame write into a plan document.

Lineage tracing follows projections, aggregates and unions. Any other operation that produces
columns, such as a window, generator or rollup, is therefore represented as a projection with its
original node name in `origin`.
"""

from __future__ import annotations

from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

from tabletrace.jvm import items, get_logical_plan
from tabletrace.sources.filesystem import qualify_path

# Placeholder function for columns whose derivation Spark does not expose. Its arguments are all
# possible source columns.
UNTRACED = "untraced"

_SCAN_ALIAS = "scan of "

Reference = dict[str, str]


def alias_as_scan(df: DataFrame, path: str) -> DataFrame:
    """Alias `df` so captured plans show it as a scan of `path`, regardless of how it was parsed."""
    return df.alias(_SCAN_ALIAS + qualify_path(df.sparkSession, path))


def build_plan_document(
    df: DataFrame, output_source: str, plan_id: str
) -> dict[str, Any]:
    """Build the plan document for writing `df` from its analyzed plan, without reading data."""
    builder = _PlanDocumentBuilder()
    root_id = builder.operation(get_logical_plan(df))
    return {
        "id": plan_id,
        "operations": {
            "write": {"outputSource": output_source, "childIds": [root_id]},
            "reads": builder.scans,
            "other": builder.steps,
        },
        "attributes": list(builder.attributes.values()),
        "expressions": {"functions": builder.functions, "constants": builder.constants},
        "untracedAttributes": builder.untraced,
        "systemInfo": {"name": "spark", "version": df.sparkSession.version},
    }


class _PlanDocumentBuilder:
    """Collects plan document entries. IDs are sequential, so equal plans yield equal documents."""

    def __init__(self) -> None:
        self.scans: list[dict] = []
        self.steps: list[dict] = []
        self.functions: list[dict] = []
        self.constants: list[dict] = []
        self.attributes: dict[int, dict] = {}
        self.untraced: list[str] = []
        self._outputs: dict[str, list[str]] = {}
        self._named_subqueries: dict[int, str] = {}
        self._subqueries: list[str] = []

    def operation(self, node: JavaObject) -> str:
        name = node.nodeName()
        if name == "SubqueryAlias" and node.alias().startswith(_SCAN_ALIAS):
            return self._add(
                self.scans, node, inputSources=[node.alias().removeprefix(_SCAN_ALIAS)]
            )
        child_ids = [self.operation(child) for child in items(node.children())]
        if name == "CTERelationRef" and node.cteId() in self._named_subqueries:
            child_ids = [self._named_subqueries[node.cteId()]]
        if not child_ids:
            return self._add(self.scans, node, inputSources=_input_paths(node))

        outer_subqueries, self._subqueries = self._subqueries, []
        params = self._params(
            node,
            [attr_id for child_id in child_ids for attr_id in self._outputs[child_id]],
        )
        child_ids, self._subqueries = child_ids + self._subqueries, outer_subqueries
        op_name = "Project" if "origin" in params else name
        op_id = self._add(
            self.steps, node, name=op_name, childIds=child_ids, params=params
        )
        if name == "CTERelationDef":
            self._named_subqueries[node.id()] = op_id
        return op_id

    def _add(self, entries: list[dict], node: JavaObject, **fields: Any) -> str:
        op_id = f"op-{len(self._outputs) + 1}"
        self._outputs[op_id] = [self._attribute(attr) for attr in items(node.output())]
        entries.append({"id": op_id, "output": self._outputs[op_id], **fields})
        return op_id

    def _params(self, node: JavaObject, input_ids: list[str]) -> dict[str, Any]:
        name = node.nodeName()
        if name == "Project":
            return {"projectList": self._refs(node.projectList())}
        if name == "Aggregate":
            return {
                "groupingExpressions": self._refs(node.groupingExpressions()),
                "aggregateExpressions": self._refs(node.aggregateExpressions()),
            }
        if name in ("Filter", "Join"):
            params = {
                "condition": condition for condition in self._refs(node.expressions())
            }
            return params | (
                {"joinType": node.joinType().toString()} if name == "Join" else {}
            )
        output_ids = [self._attribute(attr) for attr in items(node.output())]
        if name == "Union" or (name != "Expand" and set(output_ids) <= set(input_ids)):
            return {}
        return {
            "origin": name,
            "projectList": self._makers(node, output_ids, input_ids),
        }

    def _makers(
        self, node: JavaObject, output_ids: list[str], input_ids: list[str]
    ) -> list[Reference]:
        """Return the source reference for each output column of a non-projection operation."""
        name = node.nodeName()
        if name == "Expand":
            refs_by_column = zip(
                *map(self._refs, items(node.projections())), strict=True
            )
            return [self._call("expand", list(refs)) for refs in refs_by_column]
        if name == "LateralJoin":
            input_ids = input_ids + self._subquery(node.right().plan())
        input_refs = [{"__attrId": attr_id} for attr_id in input_ids]
        if name == "CTERelationRef":
            return input_refs
        refs_by_id = dict(zip(input_ids, input_refs, strict=True))
        new_ids = [attr_id for attr_id in output_ids if attr_id not in refs_by_id]
        if name == "Window":
            refs_by_id.update(
                zip(new_ids, self._refs(node.windowExpressions()), strict=True)
            )
        elif name == "Generate":
            refs_by_id |= dict.fromkeys(new_ids, self._ref(node.generator()))
        elif new_ids:
            refs_by_id |= dict.fromkeys(new_ids, self._call(UNTRACED, input_refs))
            self.untraced += new_ids
        return [refs_by_id[attr_id] for attr_id in output_ids]

    def _subquery(self, plan: JavaObject) -> list[str]:
        """Add a subquery as a child of the current operation and return its output IDs."""
        op_id = self.operation(plan)
        self._subqueries.append(op_id)
        return self._outputs[op_id]

    def _attribute(self, attr: JavaObject) -> str:
        expr_id = attr.exprId().id()
        if expr_id not in self.attributes:
            self.attributes[expr_id] = {
                "id": f"attr-{len(self.attributes)}",
                "name": attr.name(),
                "dataType": attr.dataType().typeName(),
            }
        return self.attributes[expr_id]["id"]

    def _refs(self, expressions: JavaObject) -> list[Reference]:
        return [self._ref(expression) for expression in items(expressions)]

    def _ref(self, expression: JavaObject) -> Reference:
        name = expression.nodeName()
        if name == "AttributeReference":
            return {"__attrId": self._attribute(expression)}
        if name == "OuterReference":
            return self._ref(expression.e())
        if name == "Literal":
            self.constants.append(
                {"id": self._next_expression_id(), "value": expression.toString()}
            )
            return {"__exprId": self.constants[-1]["id"]}
        if name in ("ScalarSubquery", "ListQuery", "Exists"):
            output_refs = [
                {"__attrId": attr_id} for attr_id in self._subquery(expression.plan())
            ]
            # The result of EXISTS also depends on the correlated columns of the outer query.
            outer_refs = self._refs(expression.outerAttrs()) if name == "Exists" else []
            return self._call(name.lower(), output_refs + outer_refs)
        if name == "WindowExpression":
            # Like grouping keys, window partition keys select rows but contribute no values.
            return self._call("over", [self._ref(expression.windowFunction())])
        child_refs = self._refs(expression.children())
        if name == "AggregateExpression" and len(child_refs) == 1:
            return child_refs[0]
        return self._call(name.lower(), child_refs)

    def _call(self, name: str, arguments: list[Reference]) -> Reference:
        self.functions.append(
            {"id": self._next_expression_id(), "name": name, "childRefs": arguments}
        )
        return {"__exprId": self.functions[-1]["id"]}

    def _next_expression_id(self) -> str:
        return f"expr-{len(self.functions) + len(self.constants)}"


def _input_paths(leaf: JavaObject) -> list[str]:
    if leaf.nodeName() != "LogicalRelation":
        return []
    relation = leaf.relation()
    if relation.getClass().getSimpleName() != "HadoopFsRelation":
        return []
    return [path.toString() for path in items(relation.location().rootPaths())]
