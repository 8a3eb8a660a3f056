"""Baseline for evaluating trained models: predict each kitchen's historical mean."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull

from prepcast.config import N_FOLDS
from prepcast.functions.values import complex_literal, alias_columns
from prepcast.operators.accuracy import mean_metrics
from prepcast.operators.lookups import LookupTable
from prepcast.operators.splits import Timeline
from prepcast.sources.schemas import LABEL_COL
from prepcast.sources.scratch import materialize


def backtest_kitchen_means(timeline: Timeline, n_folds: int = N_FOLDS) -> DataFrame:
    """Return the error of the per-kitchen training means for each fold. Unseen kitchens use the global training mean.

    Folds use an expanding window, so cumulative sums over one aggregate row per kitchen and fold fit all folds at once.
    """
    orders = timeline.in_folds(n_folds)
    prior_folds = (
        Window.partitionBy("kitchen_id")
        .orderBy("fold")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    kitchen_stats = materialize(
        orders.groupBy("kitchen_id", "fold")
        .agg(count("*").alias("n"), F.sum(LABEL_COL).alias("seconds"))
        .withColumn(
            "kitchen_mean",
            F.sum("seconds").over(prior_folds) / F.sum("n").over(prior_folds),
        )
    )
    running_count = 0
    running_seconds = 0.0
    fold_stats = []
    for _, n, seconds in sorted(
        kitchen_stats.groupBy("fold").agg(F.sum("n"), F.sum("seconds")).collect()
    ):
        running_count = running_count + n
        running_seconds = running_seconds + seconds
        fold_stats.append({"n": running_count, "mean": running_seconds / running_count})
    train_stats = complex_literal(fold_stats, "array<struct<n: bigint, mean: double>>")[
        col("fold") - 1
    ]
    counts = {
        "n_train": train_stats["n"],
        "n_val": count("*"),
        "n_unseen": count_if(isnull("kitchen_mean")),
    }
    return (
        LookupTable(kitchen_stats, ["kitchen_id", "fold"], "n")
        .attach(orders.filter(col("fold") > 0))
        .withColumns(
            {
                "actual": col(LABEL_COL),
                "predicted": coalesce("kitchen_mean", train_stats["mean"]),
            }
        )
        .groupBy("fold")
        .agg(*alias_columns(counts), *mean_metrics("mae", "rmse"))
    )
