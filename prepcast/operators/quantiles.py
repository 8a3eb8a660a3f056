"""Exact, linearly interpolated quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module instead
range-partitions the values into blocks, uses the block sizes to find the few blocks that contain the
quantile positions, and sorts only those.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    floor,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
)

from prepcast.functions.values import (
    as_column,
    finite_or_null,
    alias_columns,
    build_struct,
    reused,
)
from prepcast.operators.ordering import BLOCK_ID, partition_into_blocks
from prepcast.sources.scratch import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Tukey's rule: values more than this many interquartile ranges outside the quartiles are outliers.
IQR_MULTIPLIER = 1.5


def outlier_bounds() -> dict[str, Column]:
    """Return the lower and upper Tukey fences, computed from the ``QUARTILES`` columns."""
    margin = IQR_MULTIPLIER * (col("q3") - col("q1"))
    return {"lower_fence": col("q1") - margin, "upper_fence": col("q3") + margin}


def _quantile_position(level: float) -> Column:
    """Return the zero-based position of a quantile in its group's sorted values."""
    return (col("n_values") - 1) * level


@reused
def _block_contains_quantile(level: float) -> Column:
    position = _quantile_position(level)
    block_offset = col("_before")
    return (ceil(position) >= block_offset) & (
        floor(position) < block_offset + col("_size")
    )


@reused
def _interpolate_quantile(level: float) -> Column:
    """Build an aggregate that interpolates a quantile. Requires each value's starting position in ``_first``."""
    position = _quantile_position(level)
    lower, upper = (
        F.max(when(col("_first") <= round_fn(position), col("value")))
        for round_fn in (floor, ceil)
    )
    return lower + (upper - lower) * (position - floor(position))


@dataclass(frozen=True)
class Distribution:
    """Per-group ``value`` and ``weight`` rows, partitioned into blocks. Rows with a null key or value are dropped."""

    rows: DataFrame
    keys: tuple[str, ...]

    @classmethod
    def counted(
        cls, df: DataFrame, keys: Sequence[str], value: Column | str
    ) -> "Distribution":
        """Build from low-cardinality values, such as whole seconds or prices, shuffling only the value counts."""
        values_df = df.select(
            *keys, as_column(value).cast("double").alias("value")
        ).dropna()
        counts_df = values_df.groupBy(*keys, "value").agg(count("*").alias("weight"))
        return cls(
            materialize(partition_into_blocks(counts_df, [*keys, "value"])), tuple(keys)
        )

    @classmethod
    def listed(
        cls, df: DataFrame, keys: Sequence[str], value: Column, carry: Sequence[str]
    ) -> "Distribution":
        """Build from high-cardinality values, keeping one row per order and passing through the ``carry`` columns.

        Salting with a hash of ``order_id`` spreads any frequent value over several blocks to avoid skew.
        """
        salted_df = df.select(
            *keys, *carry, value.alias("value"), F.hash("order_id").alias("_salt")
        )
        blocks_df = partition_into_blocks(
            salted_df.dropna(subset=[*keys, "value"]), [*keys, "value", "_salt"]
        )
        return cls(
            materialize(blocks_df.drop("_salt")).withColumn("weight", lit(1)),
            tuple(keys),
        )

    def quantiles(self, levels: Mapping[str, float]) -> DataFrame:
        """Return ``n_values`` and one column per named quantile level for each group."""
        return self._quantiles(levels).drop("_span")

    def _quantiles(self, levels: Mapping[str, float]) -> DataFrame:
        block_window = (
            Window.partitionBy(*self.keys, BLOCK_ID)
            .orderBy("value")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        first_position = (
            col("_before") + F.sum("weight").over(block_window) - col("weight")
        )
        quantile_blocks_df = self._blocks_holding(levels.values())
        # Safe to broadcast: there are no more block IDs than shuffle partitions.
        candidates_df = self.rows.join(
            broadcast(quantile_blocks_df.select(BLOCK_ID).distinct()),
            BLOCK_ID,
            "left_semi",
        )
        return (
            replace(self, rows=candidates_df)
            ._joined(quantile_blocks_df)
            .withColumn("_first", first_position)
            .groupBy(*self.keys, "n_values", "_span")
            .agg(
                *(
                    _interpolate_quantile(level).alias(name)
                    for name, level in levels.items()
                )
            )
        )

    def _joined(self, block_stats_df: DataFrame) -> DataFrame:
        """Join one row per group and block. The hash join keeps large groups distributed and avoids a sort."""
        return self.rows.join(
            block_stats_df.hint("shuffle_hash"), [*self.keys, BLOCK_ID]
        )

    def _with_quartiles(self) -> DataFrame:
        block_ids = explode(sequence("_span.first", "_span.last"))
        return self._joined(self._quantiles(QUARTILES).withColumn(BLOCK_ID, block_ids))

    def _blocks_holding(self, levels: Iterable[float]) -> DataFrame:
        """Return the blocks containing the quantiles, with the group's size and block range and the block's offset."""
        group_window = Window.partitionBy(*self.keys)
        block_size = col("_size")
        window_columns = {
            "n_values": F.sum(block_size).over(group_window),
            "_span": build_struct(
                first=F.min(BLOCK_ID).over(group_window),
                last=F.max(BLOCK_ID).over(group_window),
            ),
            "_before": F.sum(block_size).over(group_window.orderBy(BLOCK_ID))
            - block_size,
        }
        return (
            self.rows.groupBy(*self.keys, BLOCK_ID)
            .agg(F.sum("weight").alias("_size"))
            .withColumns(window_columns)
            .filter(reduce(or_, map(_block_contains_quantile, levels)))
            .drop("_size")
        )

    def summaries(self) -> DataFrame:
        """Compute ``n_values``, mean, sample standard deviation, min, max and quartiles per group."""
        # Centre on the median to avoid catastrophic cancellation in the sum of squares.
        deviation = col("value") - col("median")
        weight = col("weight")
        n = F.sum("weight")
        sum_squares = (
            F.sum(weight * deviation * deviation) - F.sum(weight * deviation) ** 2 / n
        )
        aggs = {
            "n_values": n,
            "mean": finite_or_null(F.sum(weight * col("value")) / n),
            "std": finite_or_null(sqrt(try_divide(sum_squares, n - 1))),
            "min": F.min("value"),
            **{name: F.max(name) for name in QUARTILES},
            "max": F.max("value"),
        }
        return self._with_quartiles().groupBy(*self.keys).agg(*alias_columns(aggs))

    def box_plots(self) -> DataFrame:
        """Compute the count, mean, quartiles, whiskers and number of outliers per group."""
        value, weight = col("value"), col("weight")
        is_inlier = value.between(*outlier_bounds().values())
        aggs = {
            "n_orders": F.sum(weight),
            "mean": F.sum(value * weight) / F.sum(weight),
            **{name: F.max(name) for name in QUARTILES},
            "whisker_low": F.min(when(is_inlier, value)),
            "whisker_high": F.max(when(is_inlier, value)),
            "n_outliers": F.sum(when(is_inlier, 0).otherwise(weight)),
        }
        return self._with_quartiles().groupBy(*self.keys).agg(*alias_columns(aggs))


def compute_global_quantiles(
    df: DataFrame, value: Column | str, levels: Sequence[float]
) -> list[float | None]:
    """Compute exact quantiles of a column over all rows. Each is None if the column has no values."""
    named_levels = {f"level_{i}": level for i, level in enumerate(levels)}
    distribution = Distribution.counted(df.withColumn("_all", lit(0)), ["_all"], value)
    rows = distribution.quantiles(named_levels).select(*named_levels).collect()
    return list(rows[0]) if rows else [None] * len(levels)
