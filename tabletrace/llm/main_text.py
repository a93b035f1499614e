"""Main text extraction from web pages, using a minimum cut between content and boilerplate.

Each text block is a node. A logistic classifier assigns a cost to both labels, and the difference
is the node's capacity from the source or to the sink. Edges connect it to the previous block, with
more weight the closer they are in the DOM tree, and to the last block with the same tag and parent.
The cut keeps a short line within an article and drops an isolated sentence among menus.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletrace.llm.batches import sanitize_text, with_computed_columns
from tabletrace.llm.block_features import (
    PRIOR_WEIGHTS,
    MarkupLabel,
    extract_block_features,
)
from tabletrace.llm.html_blocks import Page, parse_page
from tabletrace.llm.min_cut import solve_min_cut

DEFAULT_WEIGHTS = tuple(PRIOR_WEIGHTS.values())

# The offset that each `MarkupLabel` adds to the log-odds from a block's features.
_MARKUP_LOG_ODDS = np.array([-16.0, -3.0, 0.0, 6.0])
_UNITS_PER_NAT = 100
_NEIGHBOUR_TIE, _SIBLING_TIE = 150, 60
_NEWTON_STEPS = 100


def fit_block_weights(
    pages: DataFrame,
    max_pages: int = 2000,
    max_blocks: int = 20_000,
    l2_penalty: float = 0.2,
) -> tuple[float, ...]:
    """Fit the content classifier on blocks labelled as article or boilerplate by their markup.

    The weights generalize to pages without such markup. Sampling is hash-based: about `max_pages`
    pages, and at most `max_blocks` of their blocks. `l2_penalty` regularizes the weights towards
    `DEFAULT_WEIGHTS`, which are returned if no block is labelled. Without regularization, labelled
    comments would train the model to treat long paragraphs as boilerplate.
    """
    n_buckets = -(-pages.count() // max_pages) or 1
    sample = (
        pages.select("html")
        .where(F.pmod(F.xxhash64("html"), F.lit(n_buckets)) == 0)
        .distinct()
    )
    examples = (
        with_computed_columns(
            sample,
            sanitize_text("html"),
            _build_training_examples,
            "examples ARRAY<ARRAY<DOUBLE>>",
        )
        .selectExpr(
            "xxhash64(html) AS page", "posexplode(examples) AS (place, example)"
        )
        .orderBy(F.xxhash64("page", "place"))
        .limit(max_blocks)
        .toArrow()["example"]
    )
    if not len(examples):
        return DEFAULT_WEIGHTS
    training_data = np.array(examples.to_pylist())
    return _fit_logistic(training_data[:, :-1], training_data[:, -1], l2_penalty)


def extract_main_text(
    pages: DataFrame, weights: Sequence[float] = DEFAULT_WEIGHTS
) -> DataFrame:
    """Extract the main content of `html` into `text`, one block per line, without a shuffle.

    `n_chars` counts its code points, `n_blocks` the page's blocks and `n_kept_blocks` its lines.

    A page that is null, empty or has no article gives an empty text; a block with tied costs is
    treated as boilerplate. Pages of any length and depth are parsed in full. Rows are processed
    independently, so duplicate rows and null ids have no effect, and empty input gives empty
    output. Result columns replace input columns of the same names.
    """
    schema = "text STRING, n_chars BIGINT, n_blocks BIGINT, n_kept_blocks BIGINT"
    return with_computed_columns(
        pages, sanitize_text("html"), partial(_extract_texts, weights), schema
    )


def select_content_blocks(
    page: Page, weights: Sequence[float] = DEFAULT_WEIGHTS
) -> list[str]:
    """Return the text of each block on the content side of the cut, in page order."""
    features, markup_labels = extract_block_features(page)
    log_odds = np.rint(
        (features @ weights + _MARKUP_LOG_ODDS[markup_labels]) * _UNITS_PER_NAT
    )
    content_mask = solve_min_cut(log_odds.astype(int).tolist(), _iter_block_edges(page))
    return [
        block.text
        for block, is_content in zip(page.blocks, content_mask, strict=True)
        if is_content
    ]


def _iter_block_edges(page: Page) -> Iterator[tuple[int, int, int]]:
    last_sibling_index: dict[tuple[int, str], int] = {}
    for index, block in enumerate(page.blocks):
        if index:
            # Siblings are at tree distance 2; every further step halves the edge weight.
            yield index - 1, index, _NEIGHBOUR_TIE >> max(block.distance - 2, 0)
        element = page.owner(block)
        if (element.parent, element.tag) in last_sibling_index:
            yield last_sibling_index[element.parent, element.tag], index, _SIBLING_TIE
        last_sibling_index[element.parent, element.tag] = index


def _extract_texts(weights: Sequence[float], sources: pa.Array) -> dict[str, pa.Array]:
    texts, n_blocks, n_kept_blocks = [], [], []
    for page in map(parse_page, sources.to_pylist()):
        content_blocks = select_content_blocks(page, weights)
        texts.append("\n".join(content_blocks))
        n_blocks.append(len(page.blocks))
        n_kept_blocks.append(len(content_blocks))
    return {
        "text": pa.array(texts, pa.string()),
        "n_chars": pa.array(map(len, texts), pa.int64()),
        "n_blocks": pa.array(n_blocks, pa.int64()),
        "n_kept_blocks": pa.array(n_kept_blocks, pa.int64()),
    }


def _build_training_examples(sources: pa.Array) -> dict[str, pa.Array]:
    """Return the feature vectors of each page's markup-labelled blocks, with the label appended."""
    examples = []
    for html in sources.to_pylist():
        features, markup_labels = extract_block_features(parse_page(html))
        labelled = np.column_stack([features, markup_labels == MarkupLabel.ARTICLE])
        examples.append(
            labelled[
                np.isin(markup_labels, [MarkupLabel.ARTICLE, MarkupLabel.BOILERPLATE])
            ].tolist()
        )
    return {"examples": pa.array(examples, pa.list_(pa.list_(pa.float64())))}


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float
) -> tuple[float, ...]:
    """Fit logistic regression by Newton steps, using a Hessian upper bound to avoid overshooting."""
    weights = np.array(DEFAULT_WEIGHTS)
    hessian_bound = features.T @ features / (4 * len(labels)) + l2_penalty * np.eye(
        len(weights)
    )
    for _ in range(_NEWTON_STEPS):
        errors = 1 / (1 + np.exp(-features @ weights)) - labels
        gradient = features.T @ errors / len(labels) + l2_penalty * (
            weights - DEFAULT_WEIGHTS
        )
        weights -= np.linalg.solve(hessian_bound, gradient)
    return tuple(weights.tolist())
