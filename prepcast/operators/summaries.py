"""Order volume and mean preparation time, by time, source and kitchen. All times are local to the kitchen."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    grouping,
    hour,
    isnotnull,
    lit,
    stddev_samp,
    weekday,
    when,
)

from prepcast.concurrency import map_concurrently
from prepcast.functions.times import day_name, is_weekend
from prepcast.functions.values import alias_columns
from prepcast.operators.ordering import rank_rows
from prepcast.sources.schemas import LABEL_COL, PLACED_AT_LOCAL_COL
from prepcast.sources.scratch import materialize

# Grouping keys for each aggregation level of the kitchen time patterns.
PATTERN_LEVELS = {
    "kitchen_hour": ["kitchen_id", "hour"],
    "kitchen_weekend": ["kitchen_id", "is_weekend"],
    "kitchen": ["kitchen_id"],
    "weekend": ["is_weekend"],
    "total": [],
}


def aggregate_volume_and_mean(orders: DataFrame, *keys: Column | str) -> DataFrame:
    aggs = {
        "n_orders": count("*"),
        "mean_seconds": avg(LABEL_COL),
        "mean_minutes": avg(LABEL_COL) / 60,
    }
    return orders.groupBy(*keys).agg(*alias_columns(aggs))


def _filter_dated_orders(orders: DataFrame) -> DataFrame:
    return orders.filter(isnotnull(PLACED_AT_LOCAL_COL))


def summarise_by_hour(orders: DataFrame) -> DataFrame:
    return aggregate_volume_and_mean(
        _filter_dated_orders(orders), hour(PLACED_AT_LOCAL_COL).alias("hour")
    ).drop("mean_seconds")


def summarise_by_weekday(orders: DataFrame) -> DataFrame:
    day = col("day_of_week")
    return aggregate_volume_and_mean(
        _filter_dated_orders(orders), weekday(PLACED_AT_LOCAL_COL).alias("day_of_week")
    ).select(
        day,
        day_name(day).alias("day_name"),
        is_weekend(day).alias("is_weekend"),
        "n_orders",
        "mean_minutes",
    )


def summarise_by_date(orders: DataFrame) -> DataFrame:
    return aggregate_volume_and_mean(
        _filter_dated_orders(orders),
        col(PLACED_AT_LOCAL_COL).cast("date").alias("local_date"),
    )


def summarise_by_source(orders: DataFrame) -> DataFrame:
    """Compute volume and mean preparation time per import source. Null sources form their own group."""
    return aggregate_volume_and_mean(orders, "import_source").drop("mean_seconds")


def summarise_by_kitchen(orders: DataFrame) -> DataFrame:
    """Compute per-kitchen statistics and descending ranks by volume and mean preparation time; ties go to the lower ID."""
    aggs = {
        "n_orders": count("*"),
        "mean_seconds": avg(LABEL_COL),
        "std_seconds": stddev_samp(LABEL_COL),
        "min_seconds": F.min(LABEL_COL),
        "max_seconds": F.max(LABEL_COL),
    }
    stats_df = materialize(orders.groupBy("kitchen_id").agg(*alias_columns(aggs)))
    measures = {"volume_rank": "n_orders", "slowness_rank": "mean_seconds"}
    by_volume, by_slowness = map_concurrently(
        orders.sparkSession,
        lambda rank_col: rank_rows(
            stats_df, [desc(measures[rank_col]), "kitchen_id"], rank_col
        ),
        measures,
    )
    return by_volume.rows.join(by_slowness.rows.drop(*aggs), "kitchen_id")


def summarise_time_patterns(orders: DataFrame) -> DataFrame:
    """Roll up all ``PATTERN_LEVELS``, pre-aggregating at the finest grain so grouping sets do not replicate order rows."""
    keys = {
        "kitchen_id": col("kitchen_id"),
        "hour": hour(PLACED_AT_LOCAL_COL),
        "is_weekend": is_weekend(weekday(PLACED_AT_LOCAL_COL)),
    }

    def is_grouped_by(level_keys: list[str]) -> Column:
        return array(*(grouping(key) == 0 for key in keys)) == lit(
            [key in level_keys for key in keys]
        )

    aggs = {
        "level": coalesce(
            *(
                when(is_grouped_by(level_keys), level)
                for level, level_keys in PATTERN_LEVELS.items()
            )
        ),
        "n_orders": F.sum("n"),
        "mean_seconds": F.sum("seconds") / F.sum("n"),
    }
    pre_agg_df = (
        _filter_dated_orders(orders)
        .groupBy(*alias_columns(keys))
        .agg(count("*").alias("n"), F.sum(LABEL_COL).alias("seconds"))
    )
    rollup_df = pre_agg_df.groupingSets(list(PATTERN_LEVELS.values()), *keys).agg(
        *alias_columns(aggs)
    )
    return rollup_df.select("level", *keys, "n_orders", "mean_seconds")
