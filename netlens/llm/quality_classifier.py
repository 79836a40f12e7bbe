"""Score document quality by co-training a text classifier with a metadata classifier (Blum and Mitchell, 1998)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netlens.functions.columns import fill_null
from netlens.llm.documents import KEY_COLUMNS
from netlens.llm.groups import salted_join
from netlens.llm.quality_features import (
    CONTENT_FEATURES,
    METADATA_SLOTS,
    STATISTICS,
    extract_features,
)
from netlens.operators.parsing import add_columns_with_pushdown_barrier
from netlens.workspace import write_through

VIEWS = ("content", "metadata")

# L2 regularisation strength per view. Metadata needs more because most of its hash slots occur in few rows.
_PENALTIES = {"content": 1.0, "metadata": 10.0}
_PSEUDO_LABEL_WEIGHT = 0.5
_CALIBRATION_FOLDS = 4
# Floor on the standard deviation, so standardisation does not inflate near-constant text statistics.
_MIN_STD_DEV = 0.05
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class CoTrainingSettings:
    """Co-training hyperparameters.

    Training samples at most ``max_labelled`` labelled rows by hash and holds out a quarter of them for calibration.
    In each of the ``exchanges`` rounds, each view scores all unlabelled rows and pseudo-labels the most confident ones
    for the other view. The per-class limit grows by ``pseudo_labels`` each round, and predictions with a calibrated
    probability below ``confidence`` are excluded.
    """

    max_labelled: int = 20_000
    exchanges: int = 3
    pseudo_labels: int = 500
    confidence: float = 0.95


@dataclass(frozen=True)
class QualityModel:
    """Calibrated per-view weights and the ensemble weights that combine them, each with the intercept first.

    ``taught`` is the number of pseudo-labels each view received in the last round.
    """

    views: dict[str, np.ndarray]
    combination: np.ndarray
    taught: dict[str, int]

    def score(self, features: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Score rows from ``extract_features``, returning the same columns as ``classify_quality``."""
        intercept, *coefs = self.combination.tolist()
        ensemble_log_odds = sum(
            (coef * F.col(view) for coef, view in zip(coefs, VIEWS)), F.lit(intercept)
        )
        return (
            features.select(
                *KEY_COLUMNS,
                *(_log_odds(view, self.views[view]).alias(view) for view in VIEWS),
            )
            .select(
                *KEY_COLUMNS,
                *(_sigmoid(F.col(view)).alias(f"{view}_score") for view in VIEWS),
                fill_null(_sigmoid(ensemble_log_odds), 0.0).alias("score"),
            )
            .withColumn("kept", F.col("score") >= threshold)
        )


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    urls: DataFrame | None = None,
    training: CoTrainingSettings = CoTrainingSettings(),
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's probability of being good: ``content_score``, ``metadata_score`` and their combined ``score``.

    ``labels`` provides ``(doc_id, quality)`` for a subset of documents, with 1 for good and 0 for bad. ``urls``
    optionally provides ``(doc_id, url)``. A row is ``kept`` when its score is at least ``threshold``.

    Texts that are null or have no words score 0 and are excluded from training. Texts are never truncated. Null
    metadata is treated as its own category. Null labels are ignored, and conflicting labels resolve to bad. Without
    labels, every text scores 0.5. Duplicate rows get the same score and are deduplicated for training, and rows with a
    null id are unlabelled. Other columns are ignored, and empty input gives an empty result.
    """
    features = extract_features(docs, urls)
    return co_train(features, labels, training).score(features, threshold)


def co_train(
    features: DataFrame,
    labels: DataFrame,
    training: CoTrainingSettings = CoTrainingSettings(),
) -> QualityModel:
    """Fit a model by co-training. Spark selects from all rows, and only bounded samples are collected to the driver."""
    doc_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg((F.min("quality") > 0).alias("good"))
    )
    non_empty = features.filter(F.isnotnull("content"))
    examples = write_through(
        salted_join(
            non_empty, doc_labels, ["doc_id"], spread_by=["row_hash"], how="left"
        ).distinct()
    )
    labelled = examples.filter(F.isnotnull("good"))
    unlabelled = examples.filter(F.isnull("good"))

    is_calibration = F.pmod(F.hash("doc_id"), _CALIBRATION_FOLDS) == 0
    sample = labelled.orderBy(F.xxhash64(*KEY_COLUMNS)).limit(training.max_labelled)
    sample = sample.select(*VIEWS, "good", is_calibration).toArrow()
    held_out = sample.column(-1).to_numpy()
    train_set = sample.filter(~held_out)
    calibration_set = sample.filter(held_out)

    pseudo_labelled = {view: train_set.slice(0, 0) for view in VIEWS}
    view_weights = {
        view: _fit_view(view, train_set, pseudo_labelled[view], calibration_set)
        for view in VIEWS
    }
    for round_num in range(1, training.exchanges + 1):
        for teacher, student in (VIEWS, VIEWS[::-1]):
            log_odds = _log_odds(teacher, view_weights[teacher])
            pseudo_labelled[student] = _select_pseudo_labels(
                unlabelled,
                log_odds,
                round_num * training.pseudo_labels,
                training.confidence,
            )
        view_weights = {
            view: _fit_view(view, train_set, pseudo_labelled[view], calibration_set)
            for view in VIEWS
        }
    return QualityModel(
        view_weights,
        _fit_ensemble(view_weights, calibration_set),
        {view: len(pseudo_labelled[view]) for view in VIEWS},
    )


def _select_pseudo_labels(
    unlabelled: DataFrame, log_odds: Column, max_per_class: int, confidence: float
) -> pa.Table:
    scored = add_columns_with_pushdown_barrier(
        unlabelled, log_odds=log_odds
    ).withColumn("good", F.col("log_odds") > 0)
    confident = scored.filter(_sigmoid(F.abs("log_odds")) >= confidence)
    sort_keys = (F.abs("log_odds").desc(), F.xxhash64(*KEY_COLUMNS))
    positives, negatives = (
        confident.filter(in_class).orderBy(*sort_keys).limit(max_per_class)
        for in_class in (F.col("good"), ~F.col("good"))
    )
    return positives.union(negatives).select(*VIEWS, "good").toArrow()


def _log_odds(view: str, weights: np.ndarray) -> Column:
    intercept = F.lit(float(weights[0]))
    coefs = F.lit(weights[1:])
    if view == "content":
        terms = F.zip_with(view, coefs, lambda value, coef: value * coef)
    else:
        terms = F.transform(view, lambda slot: coefs[slot])
    return F.aggregate(terms, intercept, lambda acc, term: acc + term)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _build_feature_matrix(view: str, examples: pa.Table) -> np.ndarray:
    feature_lists = examples[view].combine_chunks()
    if view == "content":
        return (
            feature_lists.flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(len(examples), CONTENT_FEATURES)
        )
    counts = np.zeros((len(examples), METADATA_SLOTS), np.uint8)
    np.add.at(
        counts,
        (
            feature_lists.value_parent_indices().to_numpy(),
            feature_lists.flatten().to_numpy(),
        ),
        1,
    )
    return counts


def _fit_view(
    view: str, labelled: pa.Table, pseudo_labelled: pa.Table, calibration_set: pa.Table
) -> np.ndarray:
    """Fit a logistic regression on true and pseudo-labels, then apply Platt scaling using held-out true labels."""
    features = np.vstack(
        [
            _build_feature_matrix(view, labelled),
            _build_feature_matrix(view, pseudo_labelled),
        ]
    )
    labels = np.concatenate(
        [labelled["good"].to_numpy(), pseudo_labelled["good"].to_numpy()]
    )
    sample_weight = np.repeat(
        [1.0, _PSEUDO_LABEL_WEIGHT], [len(labelled), len(pseudo_labelled)]
    )
    centre = np.zeros(features.shape[1])
    basis = np.eye(features.shape[1])
    if view == "content" and len(features):
        centre, basis = _fit_standardisation(features)
        features = (features - centre) @ basis
    weights = _fit_logistic_regression(
        features,
        labels,
        np.zeros(features.shape[1] + 1),
        _PENALTIES[view],
        sample_weight,
    )
    coefs = basis @ weights[1:]
    intercept = weights[0] - centre @ coefs

    raw_log_odds = intercept + _build_feature_matrix(view, calibration_set) @ coefs
    shift, scale = _fit_logistic_regression(
        raw_log_odds[:, None], calibration_set["good"].to_numpy(), np.array([0.0, 1.0])
    )
    return np.concatenate([[shift + scale * intercept], scale * coefs])


def _fit_standardisation(content: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the centring vector and transformation matrix that standardise the content features.

    Text statistics are scaled to zero mean and unit variance. Trigram sketches are centred on the mean sketch and
    scaled by their evidence weight, so a short text is not classified as gibberish just for lacking common trigrams.
    """
    statistics, evidence, sketches = np.split(
        content, [STATISTICS, STATISTICS + 1], axis=1
    )
    centre = np.zeros(CONTENT_FEATURES)
    basis = np.delete(np.eye(CONTENT_FEATURES), STATISTICS, axis=1)
    centre[:STATISTICS] = statistics.mean(axis=0)
    basis[:STATISTICS, :STATISTICS] /= np.maximum(statistics.std(axis=0), _MIN_STD_DEV)
    basis[STATISTICS, STATISTICS:] = -sketches.sum(axis=0) / evidence.sum()
    return centre, basis


def _fit_ensemble(
    view_weights: dict[str, np.ndarray], calibration_set: pa.Table
) -> np.ndarray:
    """Fit the weights that combine the views on the calibration set.

    The prior assumes independent views: their log odds are summed and the base rate is counted once.
    """
    labels = calibration_set["good"].to_numpy()
    base_log_odds = np.log((labels.sum() + 1) / ((~labels).sum() + 1))
    log_odds = np.column_stack(
        [
            view_weights[view][0]
            + _build_feature_matrix(view, calibration_set) @ view_weights[view][1:]
            for view in VIEWS
        ]
    )
    return _fit_logistic_regression(
        log_odds, labels, np.array([-base_log_odds, 1.0, 1.0])
    )


def _fit_logistic_regression(
    features: np.ndarray,
    labels: np.ndarray,
    prior: np.ndarray,
    penalty: float = 1,
    sample_weight: np.ndarray | float = 1,
) -> np.ndarray:
    """Fit an intercept and coefficients by Newton's method with step halving and an L2 penalty centred on ``prior``."""
    design = np.column_stack([np.ones(len(features)), features])

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = design @ weights
        losses = sample_weight * (np.logaddexp(0, log_odds) - labels * log_odds)
        return losses.sum() + penalty * np.square(weights - prior).sum() / 2

    weights = prior
    while True:
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        gradient = design.T @ (sample_weight * (probs - labels)) + penalty * (
            weights - prior
        )
        hessian = (
            design.T * (sample_weight * probs * (1 - probs))
        ) @ design + penalty * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        prev_loss = compute_loss(weights)
        while (improvement := prev_loss - compute_loss(weights - step)) < 0:
            step /= 2
        weights = weights - step
        if not improvement > _TOLERANCE:
            return weights
