"""Per-kitchen ridge models for kitchens with enough training data."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, pmod, when, xxhash64

from prepcast.concurrency import run_concurrently
from prepcast.errors import ModelError
from prepcast.features.scaling import RAW_FEATURES_COL
from prepcast.functions.vectors import dot, double_array_literal
from prepcast.models.examples import FeaturisedSplits
from prepcast.models.linear import Ridge, unscale_coefficients
from prepcast.models.model import PrepTimeModel
from prepcast.models.moments import moment_inputs, solve_ridge, accumulate_moments
from prepcast.models.registry import ModelRegistry
from prepcast.operators.lookups import LookupTable, salt_bucket_count
from prepcast.operators.predictions import clip_prediction
from prepcast.sources.journal import JournalEntry
from prepcast.sources.scratch import materialize

MIN_KITCHEN_ORDERS = 50

_KITCHEN_MODELS_TABLE = "kitchen_models"


def _fit_kitchen_models(
    splits: FeaturisedSplits, alpha: float, min_orders: int
) -> DataFrame:
    """Return one row of raw-scale ridge coefficients per kitchen with at least ``min_orders`` training orders.

    Most kitchens are fitted in a single task. Skewed kitchens are salted across several tasks. Each task streams
    its salt bucket into a fixed-size moment matrix, and only those matrices are shuffled, merged and solved.
    """
    train_df = splits.train
    scaler = splits.features.scaler
    means = scaler.means
    scales = scaler.scales
    matrix_dim = scaler.width + 2

    def compute_partial_moments(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        moments = accumulate_moments(batches, means, scales)
        yield pa.record_batch(
            {"kitchen_id": [key[0].as_py()], "moments": [moments.ravel()]}
        )

    def solve_model(key: tuple, moments: np.ndarray) -> pa.RecordBatch:
        offset, slopes = unscale_coefficients(
            *solve_ridge(moments, alpha), means, scales
        )
        model = {
            "kitchen_id": key[0].as_py(),
            "n_train": int(moments[0, 0]),
            "offset": offset,
            "slopes": slopes,
        }
        return pa.RecordBatch.from_pylist([model])

    def fit_from_orders(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield solve_model(key, accumulate_moments(batches, means, scales))

    def fit_from_moments(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partial_moments = (
            batch["moments"].flatten().to_numpy().reshape(-1, matrix_dim, matrix_dim)
            for batch in batches
        )
        yield solve_model(
            key, sum(matrices.sum(axis=0) for matrices in partial_moments)
        )

    order_counts = materialize(
        train_df.groupBy("kitchen_id").count().filter(col("count") >= min_orders)
    )
    eligible_df = LookupTable(order_counts, ["kitchen_id"], "count").attach(
        train_df, how="inner"
    )
    n_salt_buckets = salt_bucket_count(train_df, col("count") / scaler.n_rows)
    schema = "kitchen_id STRING, n_train BIGINT, offset DOUBLE, slopes ARRAY<DOUBLE>"
    unsalted_groups = (
        eligible_df.filter(n_salt_buckets == 1)
        .select("kitchen_id", *moment_inputs())
        .groupBy("kitchen_id")
    )
    skewed_groups = (
        eligible_df.filter(n_salt_buckets > 1)
        .select(
            "kitchen_id",
            pmod(xxhash64("order_id"), n_salt_buckets).alias("part"),
            *moment_inputs(),
        )
        .groupBy("kitchen_id", "part")
        .applyInArrow(
            compute_partial_moments, "kitchen_id STRING, moments ARRAY<DOUBLE>"
        )
        .groupBy("kitchen_id")
    )
    return materialize(
        unsalted_groups.applyInArrow(fit_from_orders, schema).union(
            skewed_groups.applyInArrow(fit_from_moments, schema)
        )
    )


@dataclass(frozen=True)
class KitchenModels:
    """A table of per-kitchen models, with ``common`` as the fallback for other kitchens. All use the same features."""

    common: PrepTimeModel
    table: DataFrame

    @classmethod
    def fit(
        cls,
        splits: FeaturisedSplits,
        learner: Ridge = Ridge(),
        min_orders: int = MIN_KITCHEN_ORDERS,
    ) -> Self:
        common_model, models_df = run_concurrently(
            splits.rows.sparkSession,
            lambda: PrepTimeModel.fit(splits, learner),
            lambda: _fit_kitchen_models(splits, learner.alpha, min_orders),
        )
        return cls(common_model, models_df)

    def predict_vectors(self, rows: DataFrame) -> DataFrame:
        """Add ``model_used`` and the clipped ``predicted`` seconds to rows with raw feature vectors."""
        joined_df = LookupTable(self.table, ["kitchen_id"], "n_train").attach(
            self.common.predict_vectors(rows)
        )
        has_kitchen_model = isnotnull("slopes")
        kitchen_prediction = col("offset") + dot(
            RAW_FEATURES_COL,
            col("slopes"),
            missing=double_array_literal(self.common.features.scaler.means),
        )
        return joined_df.select(
            *rows.columns,
            when(has_kitchen_model, "kitchen").otherwise("common").alias("model_used"),
            when(has_kitchen_model, kitchen_prediction)
            .otherwise(col("predicted"))
            .alias("predicted"),
        ).withColumn("predicted", clip_prediction("predicted"))

    def predict(self, orders: DataFrame) -> DataFrame:
        return self.predict_vectors(self.common.features.with_raw_vector(orders)).drop(
            RAW_FEATURES_COL
        )

    def save(self, registry: ModelRegistry) -> JournalEntry:
        return registry.save(self.common, tables={_KITCHEN_MODELS_TABLE: self.table})

    @classmethod
    def load(cls, registry: ModelRegistry, version: int | None = None) -> Self:
        entry = registry.find(version)
        if not (entry.folder / _KITCHEN_MODELS_TABLE).exists():
            raise ModelError(f"version {entry.number} has no kitchen models")
        return cls(
            registry.load(entry.number),
            (entry.folder / _KITCHEN_MODELS_TABLE).read_table(),
        )
