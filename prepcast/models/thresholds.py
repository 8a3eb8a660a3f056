"""Candidate split thresholds and feature binning for trees.

Each feature has two sides, its positive and its negative values. An order passes a split if its magnitude on that
side is at least the threshold. Zero passes no split, so only the stored entries of the sparse vectors are read.
Thresholds are indexed by side and magnitude, and a value's bin code is the index of the last threshold it passes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    col,
    collect_set,
    explode,
    inline,
    lit,
    nanvl,
    percentile,
    pmod,
    size,
    when,
    xxhash64,
    zip_with,
)

from prepcast.features.scaling import RAW_FEATURES_COL, Scaler
from prepcast.functions.vectors import (
    double_array_literal,
    stored_positions,
    stored_values,
)

_LEVELS_PER_SIDE = 128
# Thresholds are quantiles of about this many orders, sampled by ID hash. Splits are still evaluated on all orders.
_QUANTILE_SAMPLE_SIZE = 100_000


def sparse_entries(scaler: Scaler) -> tuple[Column, Column]:
    """Return the raw vector's ``positions`` and ``values``, imputing missing values with the training mean."""
    means = double_array_literal(scaler.means)
    positions = stored_positions(RAW_FEATURES_COL)
    values = zip_with(
        positions,
        stored_values(RAW_FEATURES_COL),
        lambda position, value: nanvl(value, means[position]),
    )
    return positions.alias("positions"), values.alias("values")


@dataclass(frozen=True)
class Thresholds:
    """Each candidate split's side (twice the feature index, plus 1 for negative values) and threshold level."""

    sides: np.ndarray
    levels: np.ndarray

    def encode_by_order(
        self, positions: pa.Array, values: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and bin code of every entry that passes at least one threshold, sorted by row."""
        row_indices = np.repeat(
            np.arange(len(values)), values.value_lengths().to_numpy()
        )
        flat_values = values.flatten().to_numpy()
        sides = 2 * positions.flatten().to_numpy() + (flat_values < 0)
        sort_indices = np.argsort(
            sides.astype(np.min_scalar_type(sides.max(initial=0))), kind="stable"
        )
        magnitudes = np.abs(flat_values).take(sort_indices)
        counts = np.bincount(sides)
        boundaries = np.append(0, np.cumsum(counts))
        offsets = np.searchsorted(self.sides, np.arange(len(counts) + 1))
        n_passed = np.empty(len(sides), np.intp)
        for side in np.flatnonzero(counts).tolist():
            span = slice(boundaries[side], boundaries[side + 1])
            n_passed[sort_indices[span]] = self.levels[
                offsets[side] : offsets[side + 1]
            ].searchsorted(magnitudes[span], "right")
        codes = offsets.take(sides) + n_passed - 1
        passing = np.flatnonzero(n_passed > 0)
        return row_indices[passing], codes[passing]

    def encode(
        self, positions: pa.Array, values: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the entries from ``encode_by_order``, sorted by bin code."""
        row_indices, codes = self.encode_by_order(positions, values)
        sort_indices = np.argsort(codes)
        return row_indices[sort_indices], codes[sort_indices]


def fit_thresholds(
    train_df: DataFrame, scaler: Scaler, max_bins: int | None = None
) -> Thresholds:
    """Compute quantile thresholds for each feature side.

    If ``max_bins`` is set, it caps the thresholds per side, and a side with at most that many distinct values uses
    each of them as a threshold.
    """
    side = 2 * col("positions") + (col("values") < 0).cast("int")
    quantiles = percentile(
        F.abs("values"), np.linspace(0, 1, max_bins or _LEVELS_PER_SIDE).tolist()
    )
    if max_bins:
        distinct_values = collect_set(F.abs("values"))
        quantiles = when(size(distinct_values) <= max_bins, distinct_values).otherwise(
            quantiles
        )
    candidates = (
        train_df.filter(
            pmod(xxhash64("order_id"), lit(scaler.n_rows)) < _QUANTILE_SAMPLE_SIZE
        )
        .select(*sparse_entries(scaler))
        .select(inline(arrays_zip("positions", "values")))
        .filter(col("values") != 0)
        .groupBy(side.alias("side"))
        .agg(array_distinct(quantiles).alias("levels"))
        .select("side", explode("levels").alias("level"))
        .toArrow()
        .sort_by([("side", "ascending"), ("level", "ascending")])
    )
    return Thresholds(candidates["side"].to_numpy(), candidates["level"].to_numpy())
