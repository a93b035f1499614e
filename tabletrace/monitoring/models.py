"""Models trained on plan structure: failure risk, duration prediction and job clustering.

Features come from a run's own plan and timestamp, never its name, so unseen jobs can be scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from tabletrace.functions.arrays import flat_map
from tabletrace.history.runs import get_current_runs
from tabletrace.monitoring.outcomes import with_outcomes
from tabletrace.operators.columns import alias_expressions, grouped
from tabletrace.operators.joins import prepare_join_side
from tabletrace.plans.distinct import deduplicate_plans, join_results_to_runs
from tabletrace.plans.documents import LINEAGE_PARTS, parse_readable_plans
from tabletrace.plans.structure import WRITTEN_ATTR_IDS
from tabletrace.scratch import reliable_checkpoint, checkpointed_with
from tabletrace.sources.filesystem import require_path


def _step_count_sql(name: str) -> str:
    return f"size(filter(steps, step -> step.name = '{name}'))"


# Structural plan features: log-scaled counts of scans and of each main step type.
SHAPE_FEATURES = {"log_scans": "log1p(size(scans))"} | {
    f"log_{name.lower()}s": f"log1p({_step_count_sql(name)})"
    for name in ("Project", "Filter", "Join", "Aggregate", "Union")
}

_PLAN_FEATURES = SHAPE_FEATURES | {
    "n_joins": _step_count_sql("Join"),
    "log_paths": f"log1p(size({flat_map('scans', 'scan', 'scan.inputSources')}))",
    "log_attributes": "log1p(size(attributes))",
    "log_functions": "log1p(size(functions))",
    "log_written": f"log1p(size({WRITTEN_ATTR_IDS}))",
}
_TIME_FEATURES = {
    "day_sine": "sin(hour(ts) * pi() / 12)",
    "day_cosine": "cos(hour(ts) * pi() / 12)",
}
FEATURES = (*_PLAN_FEATURES, *_TIME_FEATURES)

# Weak enough to keep probabilities calibrated; keeps the fit well defined on few or identical rows.
_REGULARISATION = 0.001
# Approximate natural log of the maximum duration that an event can report.
_MAX_LOG_NANOS = 43


def build_run_features(runs: DataFrame, messages: DataFrame) -> DataFrame:
    """Return `FEATURES` and `ts` per readable run, with `failed` and `duration_ns` where known."""
    plans = parse_readable_plans(deduplicate_plans(runs), *LINEAGE_PARTS)
    features = join_results_to_runs(
        runs, plans, *alias_expressions(_PLAN_FEATURES)
    ).selectExpr(
        "plan_id",
        "application_id",
        "ts",
        *_PLAN_FEATURES,
        *alias_expressions(_TIME_FEATURES),
    )
    return reliable_checkpoint(with_outcomes(features, messages))


def train_failure_model(features: DataFrame, model_path: str) -> None:
    """Fit a logistic regression on runs with a known outcome and save the model."""
    _train(features, "double(failed)", "binomial", model_path)


def score_failure_risk(features: DataFrame, model_path: str) -> DataFrame:
    """Return `(plan_id, failed, risk)`, where `risk` is the saved model's failure probability."""
    scored = PipelineModel.load(model_path).transform(features)
    return scored.selectExpr("plan_id", "failed", "prediction AS risk")


def train_duration_model(features: DataFrame, model_path: str) -> None:
    """Fit a linear regression to the log of the known run durations and save the model."""
    _train(features, "ln(duration_ns)", "gaussian", model_path)


def predict_durations(features: DataFrame, model_path: str) -> DataFrame:
    """Return `(plan_id, duration_ns, predicted_ns)` using the saved model."""
    scored = PipelineModel.load(model_path).transform(features)
    duration_sql = f"exp(least(greatest(prediction, 0), {_MAX_LOG_NANOS}))"
    return scored.selectExpr(
        "plan_id", "duration_ns", f"{duration_sql} AS predicted_ns"
    )


def cluster_plan_shapes(
    runs: DataFrame, max_clusters: int = 8, seed: int = 1
) -> DataFrame:
    """Cluster the current runs with k-means over `SHAPE_FEATURES`.

    Returns `(dataset, plan_id, cluster_id, distance)`. Many plans share a shape, so the model is
    fitted on the distinct shapes, weighted by count.
    """
    feature_names = list(SHAPE_FEATURES)
    current_runs = parse_readable_plans(get_current_runs(runs), "scans", "steps")
    current_runs = reliable_checkpoint(
        current_runs.selectExpr(
            "dataset", "plan_id", *alias_expressions(SHAPE_FEATURES)
        )
    )
    shapes = VectorAssembler(inputCols=feature_names, outputCol="features").transform(
        grouped(current_runs, feature_names, weight="count(1)")
    )
    shapes, metrics = checkpointed_with(shapes, n_shapes="count(1)")
    if metrics["n_shapes"] <= 1:
        return current_runs.selectExpr(
            "dataset", "plan_id", "0 AS cluster_id", "0D AS distance"
        )
    # The default solver fails when there are fewer shapes than clusters.
    k_means = KMeans(
        k=max_clusters,
        seed=seed,
        weightCol="weight",
        predictionCol="cluster_id",
        solver="row",
    )
    clustered = k_means.fit(shapes).transform(shapes)
    centroid_aggs = {
        f"mean_{name}": f"sum({name} * weight) / sum(weight)" for name in feature_names
    }
    squared_distance_sql = " + ".join(
        f"pow({name} - mean_{name}, 2)" for name in feature_names
    )
    distances = clustered.join(
        grouped(clustered, ["cluster_id"], **centroid_aggs), "cluster_id"
    ).selectExpr(
        *feature_names, "cluster_id", f"sqrt({squared_distance_sql}) AS distance"
    )
    return current_runs.join(prepare_join_side(distances), feature_names).select(
        "dataset", "plan_id", "cluster_id", "distance"
    )


def _train(features: DataFrame, label_sql: str, family: str, model_path: str) -> None:
    model_path = require_path(model_path, "model path")
    labelled = features.selectExpr("*", f"{label_sql} AS label").where(
        "label IS NOT NULL"
    )
    if labelled.isEmpty():
        raise ValueError("There is no run with an outcome to learn from.")
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        GeneralizedLinearRegression(family=family, regParam=_REGULARISATION, tol=1e-4),
    ]
    Pipeline(stages=stages).fit(labelled).write().overwrite().save(model_path)
