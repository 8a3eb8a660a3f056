"""Featurised datasets for model training."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from prepcast.concurrency import shared_property
from prepcast.errors import InputError
from prepcast.features.feature_set import FeatureSet, FittedFeatures
from prepcast.models.moments import compute_moments
from prepcast.models.tree_input import repartition_deterministically
from prepcast.operators.splits import only
from prepcast.sources.schemas import LABEL_COL


@dataclass(frozen=True)
class FeaturisedSplits:
    """Orders with their dataset split and raw feature vectors, computed once and reused across models."""

    features: FittedFeatures
    rows: DataFrame
    train: DataFrame

    @classmethod
    def of(
        cls,
        orders: DataFrame,
        feature_set: FeatureSet | None = None,
        fit_on: Sequence[str] = ("train",),
    ) -> Self:
        """Fit the features on the splits named in ``fit_on``, which also become the training set."""
        features, rows = (feature_set or FeatureSet()).fit_and_store(
            orders,
            col("split").isin(*fit_on),
            keep=["order_id", "kitchen_id", "split", LABEL_COL],
        )
        if not features.scaler.n_rows:
            raise InputError("there are too few clean orders to train on")
        return cls(features, rows, only(rows, *fit_on))

    @shared_property
    def moments(self) -> np.ndarray:
        return compute_moments(self.train, self.features.scaler)

    @shared_property
    def for_trees(self) -> DataFrame:
        return repartition_deterministically(self.train, self.features.scaler)
