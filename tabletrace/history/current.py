"""Current lineage of each dataset, as column formulas and as an incrementally updated table."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tabletrace.history.runs import RUN_ORDER, get_current_runs
from tabletrace.operators.columns import last_per_key
from tabletrace.plans.formulas import formula_sql, with_formula_definitions
from tabletrace.plans.full import FULL_LINEAGE, attribute_node, trace_plans
from tabletrace.plans.structure import lookup_attribute_sql
from tabletrace.sources.layered import LayeredTable

_TABLE_SCHEMA = """
    dataset STRING, plan_id STRING, ts TIMESTAMP_NTZ,
    lineage ARRAY<STRUCT<pos: INT, source_column: STRING, source_dataset: STRING,
                         target_column: STRING, target_dataset: STRING>>"""


def column_formulas(runs: DataFrame) -> DataFrame:
    """Return `(dataset, pos, target_column, formula)`. Cyclic formulas are null."""
    plans = with_formula_definitions(trace_plans(get_current_runs(runs), "constants"))
    return plans.selectExpr(
        "dataset",
        f"""inline(transform(written, (id, pos) -> named_struct(
            'pos', pos,
            'target_column', {lookup_attribute_sql("id")}.name,
            'formula', {formula_sql(attribute_node("id"))})))""",
    )


@dataclass(frozen=True)
class CurrentLineage:
    """A persisted table of the column lineage from each dataset's latest run.

    Each dataset's lineage is stored in one row, so a newer run replaces it entirely, even if that
    run has no columns. Loads are idempotent, and batches may arrive in any order.
    """

    spark: SparkSession
    path: str

    def load(self, runs: DataFrame) -> None:
        """Resolve and upsert the full lineage of a batch of runs."""
        self.merge(
            trace_plans(get_current_runs(runs)).selectExpr(
                "*", f"{FULL_LINEAGE} AS lineage"
            )
        )

    def merge(self, resolved_runs: DataFrame) -> None:
        """Upsert parseable runs that already have `dataset` and `lineage` columns."""
        self._table.add(resolved_runs.select("dataset", "plan_id", "ts", "lineage"))

    def read(self) -> DataFrame:
        """Return `(dataset, plan_id, ts, pos, target_column, source_column, source_dataset)`."""
        run_columns = ("dataset", "plan_id", "ts")
        lineage = self._table.read().selectExpr(*run_columns, "inline(lineage)")
        return lineage.select(
            *run_columns, "pos", "target_column", "source_column", "source_dataset"
        )

    @property
    def _table(self) -> LayeredTable:
        keep_latest = partial(last_per_key, keys=["dataset"], order=RUN_ORDER)
        return LayeredTable(self.spark, self.path, _TABLE_SCHEMA, keep_latest)
