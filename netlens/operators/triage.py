"""Train and evaluate a false-positive classifier on analyst-labelled alerts."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netlens.functions.columns import fill_null, recode
from netlens.workspace import checkpoint, observe_metrics

FEATURES = ("rule", "rule_type", "severity", "level", "client_net", "server_net")

_PREFIX_PATTERN = r"\A[^.:]*"
_HASH_BUCKETS = 2**16
_SCORE_STEPS = 10_000
# Regularization makes the objective strictly convex, so training always converges and needs no iteration limit.
_CONVERGENCE_PARAMS = {"tol": 1e-6, "maxIter": 2**31 - 1}


def extract_alert_features(alerts: DataFrame) -> DataFrame:
    """Return the ``alert_id``, features and ``label`` of each distinct alert.

    To avoid label leakage, features must only use what is known when an alert fires, never later analyst feedback.
    The label is 1 for an alert marked as a false positive, 0 for one marked as a true positive, and null otherwise.
    """
    features = (
        F.col("alert_name"),
        F.col("rule_type"),
        F.lower("severity"),
        F.lower("threshold_level"),
        F.regexp_extract("client_ip", _PREFIX_PATTERN, 0),
        F.regexp_extract("server_ip", _PREFIX_PATTERN, 0),
    )
    label = recode(F.lower("false_positive"), {"true": 1.0, "false": 0.0})
    feature_cols = (
        fill_null(value, "").alias(name)
        for name, value in zip(FEATURES, features, strict=True)
    )
    return alerts.select("alert_id", *feature_cols, label.alias("label")).distinct()


def _hashed(df: DataFrame) -> DataFrame:
    return FeatureHasher(
        numFeatures=_HASH_BUCKETS, inputCols=list(FEATURES), outputCol="features"
    ).transform(df)


def train_model(
    alert_features: DataFrame, prior_strength: float = 2.0
) -> LogisticRegressionModel:
    """Fit a logistic regression to the labelled rows of ``alert_features``.

    All features are categorical, so alerts are first aggregated into weighted feature and label combinations, and the
    optimiser iterates over those. ``prior_strength`` shrinks the coefficients of rare values towards zero.
    """
    # Add one featureless example per class so the fit is defined when there is only one class or no labelled data.
    pseudo_examples = alert_features.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("double").alias("label")
    )
    examples = alert_features.dropna(subset=["label"]).unionByName(
        pseudo_examples, allowMissingColumns=True
    )
    combinations, observation = observe_metrics(
        examples.groupBy(*FEATURES, "label").count(), examples=F.sum("count")
    )
    training_data = _hashed(checkpoint(combinations))
    reg_param = prior_strength / observation.get["examples"]
    return LogisticRegression(
        weightCol="count",
        regParam=reg_param,
        standardization=False,
        **_CONVERGENCE_PARAMS,
    ).fit(training_data)


def score_alerts(
    alert_features: DataFrame, model: LogisticRegressionModel
) -> DataFrame:
    """Return ``(alert_id, score, label)`` with the predicted false-positive probability and the analyst's label, if any."""
    # Round the score because its last digits depend on task completion order during training.
    score = F.round(vector_to_array("probability")[1], 6)
    return model.transform(_hashed(alert_features)).select(
        "alert_id", score.alias("score"), "label"
    )


def area_under_roc(predictions: DataFrame) -> float | None:
    """Compute ROC AUC with scores binned to four decimal places. Return None unless both classes are present."""
    label = F.col("label")
    score_bins = predictions.groupBy(F.floor(F.col("score") * _SCORE_STEPS)).agg(
        F.count_if(label == 1), F.count_if(label == 0)
    )
    total_positives = total_negatives = concordant_pairs = 0
    for _, positives, negatives in sorted(score_bins.collect()):
        concordant_pairs += positives * (total_negatives + negatives / 2)
        total_positives = total_positives + positives
        total_negatives = total_negatives + negatives
    return (
        concordant_pairs / (total_positives * total_negatives)
        if total_positives and total_negatives
        else None
    )
