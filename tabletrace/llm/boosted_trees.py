"""Gradient-boosted trees that are fitted by Spark ML and applied as a plain SQL expression."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Row

from tabletrace.scratch import checkpointed_with, scratch_folder


def fit_log_odds(
    sample_df: DataFrame, feature_cols: Sequence[str], n_trees: int, max_depth: int
) -> str:
    """Fit a classifier on `feature_cols` and return SQL for the log-odds that `label` is 1.

    `sample_df` must be of bounded size. If it lacks either label (0 or 1), the result is constant.
    """
    train_df = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(sample_df)
    train_df, label_counts = checkpointed_with(
        train_df.select("features", "label"),
        n_positive="count_if(label = 1)",
        n_negative="count_if(label = 0)",
    )
    if not (label_counts["n_positive"] and label_counts["n_negative"]):
        return (
            f"ln({label_counts['n_positive'] + 1}D / {label_counts['n_negative'] + 1}D)"
        )

    classifier = GBTClassifier(
        maxIter=n_trees, maxDepth=max_depth, stepSize=0.3, minInstancesPerNode=5, seed=0
    )
    model = classifier.fit(train_df)
    # Read the tree nodes from the saved model, which is how Spark exposes them publicly.
    model_dir = scratch_folder(sample_df.sparkSession, "trees")
    model.save(model_dir)
    trees: list[dict[int, Row]] = [{} for _ in model.treeWeights]
    for row in sample_df.sparkSession.read.parquet(f"{model_dir}/data").collect():
        trees[row.treeID][row.nodeData.id] = row.nodeData
    return " + ".join(
        f"{2 * weight!r}D * {_tree_to_sql(nodes, 0, feature_cols)}"
        for nodes, weight in zip(trees, model.treeWeights, strict=True)
    )


def _tree_to_sql(
    nodes: Mapping[int, Row], node_id: int, feature_cols: Sequence[str]
) -> str:
    node = nodes[node_id]
    if node.leftChild < 0:
        return f"{node.prediction!r}D"
    (threshold,) = node.split.leftCategoriesOrThreshold
    left_sql, right_sql = (
        _tree_to_sql(nodes, child_id, feature_cols)
        for child_id in (node.leftChild, node.rightChild)
    )
    return f"IF({feature_cols[node.split.featureIndex]} <= {threshold!r}D, {left_sql}, {right_sql})"
