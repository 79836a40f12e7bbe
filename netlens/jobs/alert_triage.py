"""Retrain the false-positive model and use it to score the latest alerts."""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netlens.operators import triage
from netlens.sources import files
from netlens.workspace import checkpoint

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TriageReport:
    """Alert scores as ``(alert_id, score)`` rows, and the model's ROC AUC on the analyst-labeled subset."""

    scores: DataFrame
    area_under_roc: float | None


def triage_alerts(alerts: DataFrame, model_path: str, since: datetime) -> TriageReport:
    """Train on alerts before ``since``, save the model to a new directory, and reload it to score the rest."""
    training_features, scoring_features = (
        triage.extract_alert_features(alerts.filter(condition))
        for condition in (F.col("ts") < since, F.col("ts") >= since)
    )
    triage.train_model(training_features).save(model_path)
    scored = checkpoint(
        triage.score_alerts(scoring_features, LogisticRegressionModel.load(model_path))
    )
    auc = triage.area_under_roc(scored)
    summary = json.dumps({"scored_since": since.isoformat(), "area_under_roc": auc})
    files.create_text(alerts.sparkSession, f"{model_path}/quality.json", summary)
    log.info("saved the false-positive model in %s: %s", model_path, summary)
    return TriageReport(scored.drop("label"), auc)
