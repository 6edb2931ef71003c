"""Persists held-out evaluation metrics alongside a model."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

logger = logging.getLogger(__name__)


def save_evaluation_metrics(metrics: DataFrame, model_dir: str) -> dict:
    """Write one row of held-out metrics as JSON under `model_dir`, then log and return it."""
    path = f"{model_dir}/evaluation"
    metrics.write.mode("overwrite").json(path)
    saved_metrics = (
        metrics.sparkSession.read.schema(metrics.schema).json(path).first().asDict()
    )
    logger.info("held-out evaluation in %s: %s", path, saved_metrics)
    return saved_metrics
