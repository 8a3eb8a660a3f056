"""Per-feature explanations of order predictions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, posexplode_outer

from prepcast.functions.values import complex_literal
from prepcast.functions.vectors import double_array_literal
from prepcast.models.linear import LinearModel
from prepcast.models.model import PrepTimeModel
from prepcast.operators.predictions import clip_prediction


def explain_predictions(model: PrepTimeModel, orders: DataFrame) -> DataFrame:
    """Return one row per order and feature, with the standardised ``value`` and the raw and clipped predictions.

    Linear models report each feature's ``contribution`` in seconds; the contributions plus the mean training label
    sum to the raw prediction. Tree models report the feature's global ``importance`` instead.
    """
    features = model.features
    position = col("position")
    if isinstance(model.regressor, LinearModel):
        attribution = (
            col("value") * double_array_literal(model.regressor.weights)[position] + 0.0
        ).alias("contribution")
    else:
        attribution = double_array_literal(model.regressor.importances())[
            position
        ].alias("importance")
    return (
        model.predict_vectors(features.with_raw_vector(orders), "raw_prediction")
        .withColumn("values", features.scaler.standardised())
        .select(
            "order_id",
            "raw_prediction",
            posexplode_outer("values").alias("position", "value"),
        )
        .select(
            "order_id",
            position,
            complex_literal(features.names, "array<string>")[position].alias("feature"),
            "value",
            attribution,
            "raw_prediction",
            clip_prediction("raw_prediction").alias("predicted"),
            lit(model.model_type).alias("model_type"),
        )
    )
