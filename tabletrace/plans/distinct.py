"""Plan deduplication, so that a plan shared by many runs is analysed only once.

A scheduled job records the same document for every run, apart from the id. Tracing a plan costs
far more than hashing it, so the distinct documents are traced and the results joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabletrace.operators.parallelism import repartition_fixed

# Match the prefix `{"id":"<id>`. Documents that don't start with their id keep it, so they are
# not deduplicated across runs.
_UP_TO_FOURTH_QUOTE = """substring_index(plan_json, '"', 4)"""
_ID_PREFIX = (
    rf"""regexp_extract({_UP_TO_FOURTH_QUOTE}, r'^\{{\s*"id"\s*:\s*"[\w-]*\z', 0)"""
)
_BLANK_ID_PREFIX = """'{"id":"'"""


def deduplicate_plans(runs: DataFrame) -> DataFrame:
    """Return `(plan_key, plan_json)` for the distinct documents, with their ids blanked."""
    documents = runs.selectExpr(
        f"{_replace_id_prefix(_BLANK_ID_PREFIX)} AS plan_json"
    ).distinct()
    # Don't partition by key: the join in `join_results_to_runs` would reuse that partitioning and
    # could not split a skewed partition.
    return repartition_fixed(documents).selectExpr(
        f"{_digest_sql('plan_json')} AS plan_key", "*"
    )


def join_results_to_runs(
    runs: DataFrame, plans: DataFrame, *result_exprs: str
) -> DataFrame:
    """Inner join deduplicated runs to `plans`, replacing `plan_json` with `result_exprs`.

    If `plan_json` is one of the results, the run's original id is restored in it.
    """
    keyed_runs = runs.selectExpr(
        "* EXCEPT (plan_json)",
        f"{_digest_sql(_replace_id_prefix(_BLANK_ID_PREFIX))} AS plan_key",
        f"{_ID_PREFIX} AS own_opening",
    )
    # Force a sort-merge join: Spark would decide whether to broadcast based on file size, which is
    # a poor estimate of the size of the arrays.
    plan_results = plans.selectExpr("plan_key", *result_exprs).hint("merge")
    joined = keyed_runs.dropDuplicates(["plan_id"]).join(plan_results, "plan_key")
    if "plan_json" in joined.columns:
        joined = joined.selectExpr(
            "* EXCEPT (plan_json)", f"{_replace_id_prefix('own_opening')} AS plan_json"
        )
    return joined.drop("own_opening")


def explode_results_per_run(
    runs: DataFrame, plans: DataFrame, struct_array: str
) -> DataFrame:
    """Join each plan's `struct_array` to its runs and explode it into `plan_id` plus its fields."""
    return join_results_to_runs(runs, plans, f"{struct_array} AS entries").selectExpr(
        "plan_id", "inline(entries)"
    )


def _replace_id_prefix(new_prefix: str) -> str:
    """Return SQL for `plan_json` with a new id prefix, slicing bytes to avoid a full decode."""
    suffix = f"string(substring(binary(plan_json), length({_ID_PREFIX}) + 1))"
    return f"IF({_ID_PREFIX} = '', plan_json, concat({new_prefix}, {suffix}))"


def _digest_sql(text: str) -> str:
    return f"coalesce(unhex(sha2({text}, 256)), X'')"
