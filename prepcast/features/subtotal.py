"""Features derived from the order subtotal."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, log1p, size

from prepcast.features.extractor import Extractor
from prepcast.functions.values import flag
from prepcast.operators.quantiles import compute_global_quantiles


@dataclass(frozen=True)
class OrderValue(Extractor):
    """Raw, log-transformed and per-item subtotal, plus low, medium and high bin indicators.

    The medium bin is the interquartile range of the training subtotals. If ``divide_by_items`` is False,
    the per-item value equals the subtotal and the ``items`` column is not required.
    """

    divide_by_items: bool = True
    quartiles: list[float | None] | None = None

    def fit(self, train_df: DataFrame) -> Self:
        return replace(
            self, quartiles=compute_global_quantiles(train_df, "subtotal", [0.25, 0.75])
        )

    def columns(self) -> dict[str, Column]:
        subtotal = col("subtotal")
        lower, upper = (
            lit(quartile).cast("double") for quartile in self.learnt(self.quartiles)
        )
        divisor = greatest(size("items"), lit(1)) if self.divide_by_items else lit(1)
        return {
            "subtotal": subtotal,
            "subtotal_log": log1p(subtotal),
            "subtotal_per_item": subtotal / divisor,
            "subtotal_bin_low": flag(subtotal <= lower),
            "subtotal_bin_medium": flag((subtotal > lower) & (subtotal <= upper)),
            "subtotal_bin_high": flag(subtotal > upper),
        }
