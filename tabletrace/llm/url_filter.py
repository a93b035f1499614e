"""Allow or block URLs by rule, falling back to boosted trees on lexical features.

Parsing, rules, features and the trees are all SQL expressions; no Python runs on executors.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletrace.llm.boosted_trees import fit_log_odds
from tabletrace.operators.columns import (
    alias_expressions,
    with_columns_evaluated_once,
    grouped,
    quoted,
)
from tabletrace.operators.joins import broadcast_if_small, size_in_bytes_sql
from tabletrace.scratch import checkpointed_with

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Additive smoothing: the pseudo-count of labelled URLs added to each suffix, half of them blocked.
_SUFFIX_SMOOTHING = 20
_N_FOLDS = 5
_FOLD_SQL = f"int(pmod(xxhash64('fold', url), {_N_FOLDS}))"


def _count_matches_sql(column: str, pattern: str) -> str:
    return f"regexp_count({column}, '{pattern}')"


def _entropy_sql(column: str) -> str:
    """Return SQL for the Shannon entropy of a string column, in bits per character."""
    frequency = f"(length({column}) - length(replace({column}, letter))) / greatest(length({column}), 1)"
    frequencies = (
        f"transform(array_distinct(split({column}, '')), letter -> {frequency})"
    )
    return f"aggregate({frequencies}, 0D, (bits, p) -> bits - coalesce(p * log2(p), 0))"


_LEXICAL_FEATURES = {
    "url_length": "length(address)",
    "host_length": "length(host)",
    "path_length": "length(path)",
    "host_depth": _count_matches_sql("host", "[.]"),
    "path_depth": _count_matches_sql("path", "[^/]+"),
    "host_hyphens": _count_matches_sql("host", "-"),
    "digit_ratio": f"{_count_matches_sql('address', '[0-9]')} / greatest(length(address), 1)",
    "host_digit_ratio": f"{_count_matches_sql('host', '[0-9]')} / greatest(length(host), 1)",
    "url_entropy": _entropy_sql("address"),
    "host_entropy": _entropy_sql("host"),
    "n_parameters": _count_matches_sql("query", "[^&]+"),
    "n_escapes": _count_matches_sql("address", "%[0-9A-Fa-f]{2}"),
}
_SUFFIXES = {
    "top_domain": "substring_index(host, '.', -1)",
    "domain": "substring_index(host, '.', -2)",
    "extension": "lower(regexp_extract(path, '[.]([A-Za-z0-9]{1,5})$', 1))",
}
FEATURES = (
    *_LEXICAL_FEATURES,
    *(f"{suffix}_{stat}" for suffix in _SUFFIXES for stat in ("count", "block_rate")),
)


class UrlRule(NamedTuple):
    """Matches URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """Statistics for each suffix type, and the trees compiled to SQL for the log-odds of blocking."""

    suffix_tables: dict[str, DataFrame]
    log_odds: str


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add the `host` and `path` of `url`, the longest matching `rule`, and its `verdict`.

    The host runs from the first `://` to `/`, `?` or `#` and is ASCII-lowercased. The path
    follows, up to `?` or `#`. Both are empty if the URL is null or has no `://`. Block rules win
    ties between rules of equal length. If no rule matches, `rule` and `verdict` are null.
    """
    host = F.translate(
        _extract_url_part(1), string.ascii_uppercase, string.ascii_lowercase
    )
    parsed_urls = pages.withColumns({"host": host, "path": _extract_url_part(2)})
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block")
    )
    decisions = [
        F.when(_matches_rule(rule), F.lit([rule.host + rule.path, rule.verdict]))
        for rule in sorted_rules
    ]
    decision = F.coalesce(*decisions, F.lit(None).cast("array<string>"))
    return parsed_urls.withColumns({"rule": decision[0], "verdict": decision[1]})


def fit_url_model(
    labelled: DataFrame, max_examples: int = 20_000, n_trees: int = 12, depth: int = 4
) -> UrlModel:
    """Train a model on rows with a `url` and a `verdict`, ignoring null verdicts.

    Suffix statistics cover all labelled rows. The trees are fitted on at most `max_examples`
    distinct rows, sampled by hash. These use out-of-fold statistics to avoid target leakage:
    otherwise a rare domain's block rate would reveal its label and dominate the other features.
    With no labelled rows, the model allows everything.
    """
    examples = labelled.where("verdict IS NOT NULL").selectExpr(
        "url", "CAST(verdict = 'block' AS DOUBLE) AS label"
    )
    suffix_tables, n_examples = _compute_suffix_stats(examples)
    # Downsample first so that each task does not send its own `max_examples` rows to the limit.
    n_buckets = max(n_examples // (2 * max_examples), 1)
    downsampled = examples.where(f"pmod(xxhash64(url), {n_buckets}) = 0").distinct()
    sample = downsampled.orderBy(F.xxhash64("url"), "label").limit(max_examples)
    features = with_url_features(
        apply_rules(sample, ()), suffix_tables, without_fold=_FOLD_SQL
    )
    # A deterministic row order makes the trees independent of the input partitioning.
    features = features.repartition(1).sortWithinPartitions("url", "label")
    return UrlModel(suffix_tables, fit_log_odds(features, FEATURES, n_trees, depth))


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel
) -> DataFrame:
    """Run `apply_rules`, add `block_probability`, and use the model's `verdict` if no rule matches.

    The model blocks only when the probability is strictly above 0.5. Null URLs are scored as empty
    strings, and long URLs are not truncated. Rows are scored independently, so duplicates and null
    ids have no effect, and empty input gives empty output. Output columns overwrite input columns
    of the same name.
    """
    passthrough_columns = pages.drop(
        "host", "path", "rule", "verdict", "block_probability"
    ).columns
    nested_pages = pages.select(
        "url", F.struct(*map(quoted, passthrough_columns)).alias("page")
    )
    features = with_url_features(apply_rules(nested_pages, rules), model.suffix_tables)
    return with_columns_evaluated_once(features, log_odds=model.log_odds).selectExpr(
        "page.*",
        "host",
        "path",
        "rule",
        "coalesce(verdict, IF(log_odds > 0, 'block', 'allow')) AS verdict",
        "1 / (1 + exp(-log_odds)) AS block_probability",
    )


def with_url_features(
    parsed_urls: DataFrame,
    suffix_tables: dict[str, DataFrame],
    without_fold: str = "-1",
) -> DataFrame:
    """Add `FEATURES` to rows with a `url`, `host` and `path`. Unseen suffixes get a neutral prior.

    `without_fold` is SQL for the fold to exclude from a row's statistics; by default, none.
    """

    def sum_out_of_fold_sql(column: str) -> str:
        total_sql = " + ".join(f"{column}[{fold}]" for fold in range(_N_FOLDS))
        return (
            f"(coalesce({total_sql}, 0) - coalesce(get({column}, {without_fold}), 0))"
        )

    n_urls = sum_out_of_fold_sql("n_urls")
    block_rate = f"({sum_out_of_fold_sql('n_blocked')} + {_SUFFIX_SMOOTHING / 2}D) / ({n_urls} + {_SUFFIX_SMOOTHING})"
    features = _with_url_parts(parsed_urls).selectExpr(
        "*", *alias_expressions(_LEXICAL_FEATURES)
    )
    for suffix, table in suffix_tables.items():
        features = features.join(table, suffix, "left").selectExpr(
            "* EXCEPT (n_urls, n_blocked)",
            f"{n_urls} AS {suffix}_count",
            f"{block_rate} AS {suffix}_block_rate",
        )
    return features


def _compute_suffix_stats(examples: DataFrame) -> tuple[dict[str, DataFrame], int]:
    """Count labelled and blocked URLs per suffix and fold, and the total examples, in one scan."""

    def count_by_fold_sql(condition: str) -> str:
        counts = (
            f"count_if(fold = {fold} AND {condition})" for fold in range(_N_FOLDS)
        )
        return f"array({', '.join(counts)})"

    stack_args = ", ".join(f"'{kind}', {kind}" for kind in _SUFFIXES)
    suffixes = _with_url_parts(apply_rules(examples, ())).selectExpr(
        "label",
        f"{_FOLD_SQL} AS fold",
        f"stack({len(_SUFFIXES)}, {stack_args}) AS (kind, suffix)",
    )
    counts = grouped(
        suffixes,
        ["kind", "suffix"],
        n_urls=count_by_fold_sql("true"),
        n_blocked=count_by_fold_sql("label = 1"),
    )
    counts, metrics = checkpointed_with(
        counts,
        n_suffixes="coalesce(sum(aggregate(n_urls, 0L, (n, more) -> n + more)), 0)",
        **{
            f"{kind}_bytes": size_in_bytes_sql(counts, f"kind = '{kind}'")
            for kind in _SUFFIXES
        },
    )
    suffix_tables = {
        kind: broadcast_if_small(
            counts.where(f"kind = '{kind}'").selectExpr(
                f"suffix AS {kind}", "n_urls", "n_blocked"
            ),
            metrics[f"{kind}_bytes"],
        )
        for kind in _SUFFIXES
    }
    return suffix_tables, metrics["n_suffixes"] // len(_SUFFIXES)


def _with_url_parts(parsed_urls: DataFrame) -> DataFrame:
    parts = parsed_urls.withColumns(
        {"address": _url_or_empty(), "query": _extract_url_part(3)}
    )
    return parts.selectExpr("*", *alias_expressions(_SUFFIXES))


def _url_or_empty() -> Column:
    return F.coalesce(F.col("url").cast("string"), F.lit(""))


def _extract_url_part(group: int) -> Column:
    return F.regexp_extract(_url_or_empty(), _URL_PATTERN, group)


def _matches_rule(rule: UrlRule) -> Column:
    host_matches = (F.col("host") == rule.host) | F.col("host").endswith(
        f".{rule.host}"
    )
    return host_matches & F.col("path").startswith(rule.path)
