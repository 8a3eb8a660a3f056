"""Retraining job that refits the model after new orders land and promotes it only if validation error improves."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from prepcast.concurrency import run_concurrently
from prepcast.errors import ModelError
from prepcast.features.feature_set import FeatureSet
from prepcast.jobs.ingest import OrderHistory
from prepcast.jobs.train import metrics_by_split
from prepcast.models.examples import FeaturisedSplits
from prepcast.models.model import PrepTimeModel
from prepcast.models.registry import ModelRegistry
from prepcast.operators.accuracy import mean_metrics
from prepcast.operators.splits import only
from prepcast.sources.schemas import LABEL_COL
from prepcast.sources.scratch import materialize

log = logging.getLogger(__name__)

MODEL_COMPARISON_SCHEMA = "model STRING, n_train BIGINT, n_val BIGINT, mae DOUBLE, rmse DOUBLE, in_service BOOLEAN"


def retrain(
    history: OrderHistory, files: DataFrame, registry: ModelRegistry
) -> list[dict]:
    """Merge the files, re-split the history and fit a candidate with the production model's features and settings.

    Both models are evaluated on the new validation split. The candidate is always saved, but promoted only if
    its MAE is lower. Promotion happens last, so an interrupted run leaves the current model in production.
    """
    if registry.in_service() is None:
        raise ModelError(f"no model is in service at {registry.folder.path}")
    current = registry.load(registry.in_service())
    history.merge(files)
    orders = history.split()

    def evaluate_current() -> dict:
        predictions = current.predict(only(orders, "val")).withColumnRenamed(
            LABEL_COL, "actual"
        )
        return (
            predictions.agg(count("*").alias("n_orders"), *mean_metrics("mae", "rmse"))
            .first()
            .asDict()
        )

    def fit_candidate() -> tuple[PrepTimeModel, dict]:
        splits = FeaturisedSplits.of(orders, FeatureSet(current.features.extractors))
        model = PrepTimeModel.fit(splits, current.learner)
        return model, metrics_by_split(materialize(model.outcomes(splits.rows)))

    current_val, (candidate, metrics) = run_concurrently(
        registry.folder.spark, evaluate_current, fit_candidate
    )
    candidate_val = metrics.get("val", current_val)
    is_better = "val" in metrics and candidate_val["mae"] < current_val["mae"]
    comparison = [
        _build_comparison_row("current", current, current_val, not is_better),
        _build_comparison_row("candidate", candidate, candidate_val, is_better),
    ]
    version = registry.save(candidate, {"metrics": metrics, "contest": comparison})
    if is_better:
        registry.promote(version.number)
    log.info(
        "version %d is in service after retraining: %s",
        registry.in_service(),
        comparison,
    )
    return comparison


def _build_comparison_row(
    name: str, model: PrepTimeModel, val_metrics: dict, in_service: bool
) -> dict:
    sizes = {"n_train": model.features.scaler.n_rows, "n_val": val_metrics["n_orders"]}
    return {
        "model": name,
        **sizes,
        "mae": val_metrics["mae"],
        "rmse": val_metrics["rmse"],
        "in_service": in_service,
    }
