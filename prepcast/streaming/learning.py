"""Online training of a ridge model on completed live orders."""

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from prepcast.errors import ModelError
from prepcast.models.examples import FeaturisedSplits
from prepcast.models.linear import Ridge
from prepcast.models.model import PrepTimeModel
from prepcast.models.moments import compute_moments
from prepcast.models.registry import ModelRegistry
from prepcast.sources.folders import Folder
from prepcast.streaming.outcomes import (
    get_first_outcomes,
    record_training_updates,
    bucket_history_by_order,
)
from prepcast.streaming.running import StreamingJob, start_update_query

_PROGRESS = "progress"


def _save_model_version(
    registry: ModelRegistry, model: PrepTimeModel, moments: np.ndarray, batch: int
) -> None:
    """Save the model with its moments and last applied batch number, so replaying a batch is idempotent."""
    registry.save(model, {_PROGRESS: {"batch": batch, "moments": moments.tolist()}})


def initialize_online_model(
    splits: FeaturisedSplits, output: Folder, learner: Ridge = Ridge()
) -> None:
    """Fit and save the initial model version for ``start_online_training``."""
    registry = ModelRegistry(output)
    if registry.latest():
        raise ModelError(f"{output.path} already holds a model")
    _save_model_version(
        registry, PrepTimeModel.fit(splits, learner), splits.moments, batch=0
    )


def start_online_training(
    feed: DataFrame, history: DataFrame, output: Folder, every: str | None = None
) -> StreamingJob[PrepTimeModel]:
    """Save a model version after each micro-batch, equivalent to a full refit on the training and live orders.

    The feature pipeline is not refitted. Live orders already present in the clean ``history`` are skipped.
    """
    registry = ModelRegistry(output)
    base_model = registry.load()
    history_ids = bucket_history_by_order(history)

    def process_batch(outcomes: DataFrame, batch: int) -> None:
        changes = record_training_updates(outcomes, batch, history_ids, output)
        progress = registry.find().folder.read_json(f"{_PROGRESS}.json")
        if progress["batch"] < batch:
            moments_delta = compute_moments(
                base_model.features.with_raw_vector(changes),
                base_model.features.scaler,
                weight=col("sign"),
            )
            moments = moments_delta + progress["moments"]
            _save_model_version(
                registry,
                replace(base_model, regressor=base_model.learner.solve(moments)),
                moments,
                batch,
            )

    return StreamingJob(
        [start_update_query(get_first_outcomes(feed), process_batch, output, every)],
        registry.load,
    )
