"""Approximate aggregations with known error bounds, using mergeable sketches of bounded size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    posexplode_outer,
    spark_partition_id,
    when,
    xxhash64,
)

from prepcast.functions.values import alias_columns
from prepcast.sources.schemas import LABEL_COL, PLACED_AT_LOCAL_COL

QUANTILE_LEVELS = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# One fifth of the documented 1% rank error bound.
_RANK_ERROR = 0.002

# 2 ** 14 registers give a standard error of 0.8%, one sixth of the documented 5% error bound.
_HLL_PRECISION = 14

# The frequent-item threshold and the allowed count error, both as fractions of all item occurrences.
MIN_ITEM_FREQUENCY = 0.005
COUNT_TOLERANCE = 0.001

# Sketches are first merged in this many tasks, so that the final merge stays small on any cluster.
_MERGE_TASKS = 256


def estimate_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate preparation time quantiles per kitchen, with at most 1% rank error."""
    estimates = percentile_approx(
        LABEL_COL, list(QUANTILE_LEVELS.values()), int(1 / _RANK_ERROR)
    )
    quantile_columns = {name: estimates[i] for i, name in enumerate(QUANTILE_LEVELS)}
    return orders.groupBy("kitchen_id").agg(
        count("*").alias("n_orders"), *alias_columns(quantile_columns)
    )


def estimate_distinct(parsed_df: DataFrame) -> DataFrame:
    """Count rows exactly and estimate distinct orders, kitchens and items to within 5%, per local date and overall."""
    is_first_position = coalesce("at", lit(0)) == 0

    def build_hll_sketch(value: Column) -> Column:
        # Hash first, because the sketch ignores empty strings.
        return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _HLL_PRECISION)

    sketches = {
        "n_orders": build_hll_sketch(when(is_first_position, col("order_id"))),
        "n_kitchens": build_hll_sketch(when(is_first_position, col("kitchen_id"))),
        "n_items": build_hll_sketch(col("item")),
    }
    day = col(PLACED_AT_LOCAL_COL).cast("date").alias("day")
    daily_df = (
        parsed_df.select(day, "order_id", "kitchen_id", "items")
        .select(
            "day",
            "order_id",
            "kitchen_id",
            posexplode_outer("items").alias("at", "item"),
        )
        .groupBy("day")
        .agg(count_if(is_first_position).alias("n_rows"), *alias_columns(sketches))
    )
    zero_count_df = parsed_df.sparkSession.range(1).select(lit(0).alias("n_rows"))
    periods = explode(array_compact(array(col("day").cast("string"), lit("all"))))
    return (
        daily_df.unionByName(zero_count_df, allowMissingColumns=True)
        .withColumn("period", periods)
        .groupBy("period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(
                hll_sketch_estimate(hll_union_agg(name, True)).alias(name)
                for name in sketches
            ),
        )
    )


def estimate_frequent_items(
    orders: DataFrame,
    min_frequency: float = MIN_ITEM_FREQUENCY,
    tolerance: float = COUNT_TOLERANCE,
) -> DataFrame:
    """Return all items with relative frequency at least ``min_frequency``, and none below ``min_frequency - tolerance``.

    The long tail of rare items is never shuffled. A frequent-items sketch that tracks m items has a
    count error below 3.5 / m of all occurrences, which here is less than half the tolerance.
    """
    max_tracked = lit(int(8 / tolerance))
    top_k = lit(int(1 / (min_frequency - tolerance)) + 1)
    partial_sketches_df = (
        orders.select(pmod(spark_partition_id(), _MERGE_TASKS).alias("task"), "items")
        .select("task", explode("items").alias("item"))
        .groupBy("task")
        .agg(
            count("*").alias("n"),
            call_function("approx_top_k_accumulate", col("item"), max_tracked).alias(
                "part"
            ),
        )
    )
    merged_sketch = call_function("approx_top_k_combine", col("part"), max_tracked)
    return (
        partial_sketches_df.groupBy(lit("all"))
        .agg(
            F.sum("n").alias("n_all"),
            call_function("approx_top_k_estimate", merged_sketch, top_k).alias("top"),
        )
        .select(inline("top").alias("item", "n_occurrences"), "n_all")
        .filter(col("n_occurrences") >= (min_frequency - tolerance / 2) * col("n_all"))
    )
