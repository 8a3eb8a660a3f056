"""Standardising features.

Orders keep their raw vector, which is sparse and has NaN for a missing value. Centring makes it dense,
so the standardised form is computed where it is needed and is not shuffled.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnan,
    lit,
    posexplode_outer,
    transform,
    var_pop,
    when,
)

from prepcast.functions.values import alias_columns
from prepcast.functions.vectors import (
    double_array_literal,
    stored_positions,
    stored_values,
)

RAW_FEATURES_COL = "raw_features"

# A standardised value this close to 0 is floating-point noise, such as that of an unseen kitchen.
CONSTANT_TOLERANCE = 1e-9


def _stats_with_implicit_zeros(stored: Row, n_rows: int) -> tuple[int, float, float]:
    """A feature's count, mean and scale, from those of its stored values."""
    n_present = n_rows - stored.n_missing
    if not stored.n:
        return n_present, 0.0, 1.0
    mean, variance = (
        (stored.lowest, 0.0)
        if stored.lowest == stored.highest
        else (stored.mean, stored.variance)
    )
    share = stored.n / n_present
    return (
        n_present,
        share * mean,
        math.sqrt(share * variance + share * (1 - share) * mean * mean) or 1.0,
    )


def standardise(raw: np.ndarray, means: list[float], scales: list[float]) -> np.ndarray:
    """(value - mean) / scale for raw vectors inside a task; 0 where the value is missing."""
    scaled = (raw - means) / scales
    return np.where(np.abs(scaled) > CONSTANT_TOLERANCE, scaled, 0.0)


@dataclass(frozen=True)
class Scaler:
    """Per feature: how many of ``n_rows`` have a value, their mean and their population standard deviation.

    A constant feature has scale 1, and one without values also mean 0.
    """

    n_rows: int
    n_present: list[int]
    means: list[float]
    scales: list[float]

    @classmethod
    def fit(cls, rows: DataFrame, width: int) -> Self:
        """Aggregate the stored entries only; the zeros that sparse vectors leave out are added by their number."""
        value = when(~isnan("value"), col("value"))
        of_stored = {
            # Every row has one first entry, so these add up to the number of rows.
            "n_first": count_if(coalesce("at", lit(0)) == 0),
            "n_missing": count_if(isnan("value")),
            "n": count(value),
            "mean": avg(value),
            "variance": var_pop(value),
            "lowest": F.min(value),
            "highest": F.max(value),
        }
        found = (
            rows.select(
                stored_positions(RAW_FEATURES_COL).alias("positions"),
                stored_values(RAW_FEATURES_COL).alias("values"),
            )
            .select("positions", posexplode_outer("values").alias("at", "value"))
            .groupBy(col("positions")[col("at")].alias("position"))
            .agg(*alias_columns(of_stored))
            .collect()
        )
        n_rows = sum(row.n_first for row in found)
        stored = {row.position: row for row in found}
        features = [
            (
                _stats_with_implicit_zeros(stored[at], n_rows)
                if at in stored
                else (n_rows, 0.0, 1.0)
            )
            for at in range(width)
        ]
        return cls(n_rows, *map(list, zip(*features)))

    @property
    def width(self) -> int:
        return len(self.means)

    def standardised(self) -> Column:
        """The raw vector as a dense array; the same values as ``standardise`` gives."""
        means = double_array_literal(self.means)
        scales = double_array_literal(self.scales)
        of_zero = double_array_literal(
            standardise(np.zeros(self.width), self.means, self.scales)
        )

        def entry(value: Column, at: Column) -> Column:
            scaled = (value - means[at]) / scales[at]
            counts = ~isnan(value) & (F.abs(scaled) > CONSTANT_TOLERANCE)
            return when(value == 0.0, of_zero[at]).when(counts, scaled).otherwise(0.0)

        return transform(vector_to_array(col(RAW_FEATURES_COL)), entry)
