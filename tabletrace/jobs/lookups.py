"""Helpers for lookup joins: running SQL over temp views and auditing join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabletrace.operators.columns import grouped


def run_sql_with_views(query: str, **views: DataFrame) -> DataFrame:
    """Register each DataFrame as a temp view, replacing any existing one, and run `query`."""
    if not views:
        raise ValueError("At least one view is required.")
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return next(iter(views.values())).sparkSession.sql(query)


def audit_lookup(
    facts: DataFrame, fact_key: str, lookup: DataFrame, lookup_key: str
) -> DataFrame:
    """Return `(key_value, finding, fact_rows, lookup_rows)` for keys without exactly one match.

    `finding` is `unmatched` if the key is missing from the lookup, `unused` if no fact row has it,
    and `multiplied` if it is duplicated in the lookup. Both sides are counted in a single pass,
    without a join.
    """
    fact_keys = facts.selectExpr(f"{fact_key} AS key", "true AS is_fact")
    lookup_keys = lookup.selectExpr(f"{lookup_key} AS key", "false").where(
        "key IS NOT NULL"
    )
    counts = grouped(
        fact_keys.union(lookup_keys),
        ["key"],
        fact_rows="count_if(is_fact)",
        lookup_rows="count_if(NOT is_fact)",
    )
    finding = """CASE
        WHEN lookup_rows = 0 THEN 'unmatched'
        WHEN fact_rows = 0 THEN 'unused'
        WHEN lookup_rows > 1 THEN 'multiplied' END"""
    return counts.selectExpr(
        "CAST(key AS STRING) AS key_value",
        f"{finding} AS finding",
        "fact_rows",
        "lookup_rows",
    ).where("finding IS NOT NULL")
