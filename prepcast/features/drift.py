"""Data drift detection between new orders and a model's training data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    every,
    inline,
    isnotnull,
    lit,
    transform,
    when,
)

from prepcast.features.feature_set import FittedFeatures
from prepcast.features.scaling import Scaler
from prepcast.functions.values import finite_or_null, build_struct
from prepcast.sources.schemas import PLACED_AT_COL
from prepcast.sources.tables import create_small_df


def _explode_categorical_values(orders: DataFrame) -> DataFrame:
    """Explode each order into one row per non-null kitchen, source and distinct item."""
    scalar_values = array(
        build_struct(kind=lit("kitchen"), value=col("kitchen_id")),
        build_struct(kind=lit("source"), value=col("import_source")),
    )
    item_values = transform(
        array_distinct("items"), lambda item: build_struct(kind=lit("item"), value=item)
    )
    return orders.select(
        PLACED_AT_COL, inline(concat(scalar_values, item_values))
    ).filter(isnotnull("value"))


def find_unseen_values(train_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return kitchens, sources and items not seen in training, with order counts and first-seen timestamps."""
    combined_df = (
        _explode_categorical_values(new_df)
        .withColumn("is_new", lit(True))
        .union(_explode_categorical_values(train_df).withColumn("is_new", lit(False)))
    )
    return (
        combined_df.groupBy("kind", "value")
        .agg(
            count("*").alias("n_orders"),
            F.min(PLACED_AT_COL).alias("first_seen_at"),
            every("is_new").alias("unseen"),
        )
        .filter("unseen")
        .drop("unseen")
    )


def measure_drift(features: FittedFeatures, new_df: DataFrame) -> DataFrame:
    """Compute the ``shift`` in each feature's mean on new orders, in training standard deviations."""
    baseline = features.scaler
    current = Scaler.fit(features.with_raw_vector(new_df), baseline.width)
    stats_df = create_small_df(
        new_df.sparkSession,
        zip(
            range(baseline.width),
            features.names,
            baseline.means,
            baseline.scales,
            current.means,
            current.n_present,
        ),
        "position INT, feature STRING, train_mean DOUBLE, scale DOUBLE, mean DOUBLE, n_present BIGINT",
    )
    new_mean = when(col("n_present") > 0, finite_or_null("mean"))
    return stats_df.select(
        "position",
        "feature",
        "train_mean",
        new_mean.alias("new_mean"),
        (current.n_rows - col("n_present")).alias("n_missing"),
        finite_or_null((new_mean - col("train_mean")) / col("scale")).alias("shift"),
    )
