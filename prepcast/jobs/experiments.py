"""Experiments that evaluate whether a model change is worth deploying."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from prepcast.features.feature_set import FeatureSet
from prepcast.features.given import PassthroughColumns
from prepcast.models.examples import FeaturisedSplits
from prepcast.models.linear import Ridge
from prepcast.models.moments import zero_out_features
from prepcast.operators.accuracy import mean_metrics
from prepcast.operators.history import with_history_features
from prepcast.sources.schemas import LABEL_COL
from prepcast.sources.scratch import materialize

HISTORY_FEATURES = ("rolling_mean_seconds", "n_past_hour", "orders_in_progress")


def measure_history_features(orders: DataFrame, learner: Ridge = Ridge()) -> DataFrame:
    """Compare ridge model error per split without (``plain``) and with (``history``) recent kitchen history features.

    Both models are solved from the same moments, so the features are fitted and computed only once.
    """
    splits = FeaturisedSplits.of(
        materialize(with_history_features(orders)),
        FeatureSet().plus(PassthroughColumns(HISTORY_FEATURES)),
    )
    history_indices = [splits.features.names.index(name) for name in HISTORY_FEATURES]
    moments_by_model = {
        "plain": zero_out_features(splits.moments, history_indices),
        "history": splits.moments,
    }
    df = splits.rows.withColumnRenamed(LABEL_COL, "actual")
    for name, moments in moments_by_model.items():
        df = learner.solve(moments).predict(df, splits.features, name)
    return (
        df.unpivot(["split", "actual"], list(moments_by_model), "model", "predicted")
        .groupBy("model", "split")
        .agg(count("*").alias("n_orders"), *mean_metrics("mae", "rmse"))
    )
