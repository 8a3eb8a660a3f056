"""Queries that train, tune and compare models. Artifacts are saved to the session's scratch directory."""

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from prepcast.config import N_FOLDS
from prepcast.features.scaling import RAW_FEATURES_COL
from prepcast.jobs.experiments import measure_history_features
from prepcast.jobs.ingest import OrderHistory
from prepcast.jobs.retrain import MODEL_COMPARISON_SCHEMA, retrain
from prepcast.jobs.train import (
    TrainingRun,
    train_best_of,
    train_model,
    train_with_early_stopping,
    tune_model,
)
from prepcast.models.baseline import backtest_kitchen_means
from prepcast.models.catalog import MAIN_MODEL_TYPES
from prepcast.models.early_stopping import CURVE_SCHEMA, PATIENCE
from prepcast.models.ensemble import average_models, fit_side_by_side
from prepcast.models.examples import FeaturisedSplits
from prepcast.models.forest import Forest
from prepcast.models.interfaces import Learner
from prepcast.models.linear import Lasso, Ridge
from prepcast.models.model import PrepTimeModel
from prepcast.models.per_kitchen import KitchenModels
from prepcast.models.registry import ModelRegistry
from prepcast.models.trees import Boosted, Leafwise
from prepcast.models.tuning import Search
from prepcast.operators.splits import only
from prepcast.plans.inputs import (
    fit_model_on_history,
    load_history_examples,
    load_history_timeline,
    load_landed_files,
    load_raw_history,
    load_split_history,
)
from prepcast.sources.schemas import LABEL_COL
from prepcast.sources.scratch import new_scratch_dir
from prepcast.sources.tables import create_small_df


def _run(
    job: Callable[..., TrainingRun],
    spark: SparkSession,
    data_dir: str,
    *settings: object,
) -> TrainingRun:
    return job(
        spark,
        load_raw_history(spark, data_dir),
        new_scratch_dir(spark, "training").path,
        *settings,
    )


def train_boosted_trees(
    spark: SparkSession, data_dir: str, learner: Boosted = Boosted()
) -> DataFrame:
    """Train the default gradient-boosted trees and return actual and predicted seconds for each clean order."""
    return _run(train_model, spark, data_dir, learner).outcomes.drop("kitchen_id")


def train_leafwise_boosting(
    spark: SparkSession, data_dir: str, learner: Leafwise = Leafwise()
) -> DataFrame:
    """Like ``train_boosted_trees``, but with smaller trees and larger leaves for faster training."""
    return _run(train_model, spark, data_dir, learner).outcomes.drop("kitchen_id")


def train_random_forest(
    spark: SparkSession, data_dir: str, learner: Forest = Forest()
) -> DataFrame:
    """Like ``train_boosted_trees``, but with a random forest, a baseline that needs no tuning."""
    return _run(train_model, spark, data_dir, learner).outcomes.drop("kitchen_id")


def train_ridge(
    spark: SparkSession, data_dir: str, learner: Ridge = Ridge()
) -> DataFrame:
    """Like ``train_boosted_trees``, but with ridge regression, the linear baseline."""
    return _run(train_model, spark, data_dir, learner).outcomes.drop("kitchen_id")


def train_lasso(
    spark: SparkSession, data_dir: str, learner: Lasso = Lasso()
) -> DataFrame:
    """Train a lasso model and return its weights for feature selection. The intercept has position -1."""
    model = _run(train_model, spark, data_dir, learner).model
    weights = zip(count(), model.features.names, model.regressor.weights)
    rows = [(-1, "intercept", model.regressor.intercept), *weights]
    return create_small_df(spark, rows, "position INT, feature STRING, weight DOUBLE")


def _build_trial_table(
    spark: SparkSession, run: TrainingRun, settings: str
) -> DataFrame:
    val_mae = run.reports["metrics"].get("val", {}).get("mae")
    rows = [
        {**trial, "val_mae": val_mae if trial["is_best"] else None}
        for trial in run.reports["trials"]
    ]
    return create_small_df(
        spark, rows, f"{settings}, cv_mae DOUBLE, is_best BOOLEAN, val_mae DOUBLE"
    )


def tune_ridge(spark: SparkSession, data_dir: str, n_folds: int = N_FOLDS) -> DataFrame:
    """Return the time-series CV error of each ridge penalty and the validation error of the refitted best model."""
    run = _run(tune_model, spark, data_dir, Ridge(), Search(n_folds))
    return _build_trial_table(spark, run, "alpha DOUBLE, fold_mae ARRAY<DOUBLE>")


def tune_boosted_trees(
    spark: SparkSession, data_dir: str, n_folds: int = N_FOLDS, **search: object
) -> DataFrame:
    """Tune boosted trees by random search with time-series CV, then refit the best and report its validation error."""
    run = _run(tune_model, spark, data_dir, Boosted(), Search(n_folds, **search))
    param_schema = (
        "learning_rate DOUBLE, max_depth INT, n_trees INT, min_leaf_orders INT"
    )
    return _build_trial_table(
        spark, run, f"draw INT, {param_schema}, row_share DOUBLE, feature_share DOUBLE"
    )


def tune_random_forest(
    spark: SparkSession, data_dir: str, n_folds: int = N_FOLDS, **search: object
) -> DataFrame:
    """Like ``tune_boosted_trees``, but for a random forest, with per-fold errors. A null ``max_depth`` is unlimited."""
    run = _run(tune_model, spark, data_dir, Forest(), Search(n_folds, **search))
    param_schema = (
        "n_trees INT, max_depth INT, min_split_orders INT, min_leaf_orders INT"
    )
    return _build_trial_table(
        spark, run, f"draw INT, {param_schema}, fold_mae ARRAY<DOUBLE>"
    )


def compare_models(
    spark: SparkSession,
    data_dir: str,
    model_types: Sequence[str | Learner] = MAIN_MODEL_TYPES,
) -> DataFrame:
    """Compare ridge, random forest and boosted trees on the same validation split, saving only the best model."""
    comparison = _run(train_best_of, spark, data_dir, model_types).reports["comparison"]
    metrics_schema = "mae DOUBLE, rmse DOUBLE, r2 DOUBLE, within_2_min_pct DOUBLE"
    return create_small_df(
        spark,
        comparison,
        f"model_type STRING, n_val BIGINT, {metrics_schema}, is_best BOOLEAN",
    )


def boosting_early_stopping(
    spark: SparkSession,
    data_dir: str,
    learner: Boosted = Boosted(),
    patience: int = PATIENCE,
) -> DataFrame:
    """Return train and validation error per boosting round, stopping after ``patience`` rounds without improvement."""
    run = _run(train_with_early_stopping, spark, data_dir, learner, patience)
    return create_small_df(spark, run.reports["curve"], CURVE_SCHEMA)


def feature_importance(
    spark: SparkSession, data_dir: str, learner: Learner = Boosted()
) -> DataFrame:
    """Rank all features by how much they reduce a tree model's error."""
    return fit_model_on_history(spark, data_dir, learner).importance_table(spark)


def ensemble_predictions(
    spark: SparkSession,
    data_dir: str,
    model_types: Sequence[str | Learner] = MAIN_MODEL_TYPES,
) -> DataFrame:
    """Return the clipped ridge, forest and boosted-tree predictions and their mean per validation and test order."""
    examples = load_history_examples(spark, data_dir)
    predictions_df = average_models(
        fit_side_by_side(examples, model_types), only(examples.rows, "val", "test")
    )
    return predictions_df.withColumnRenamed(LABEL_COL, "actual").drop(
        "kitchen_id", RAW_FEATURES_COL
    )


def per_kitchen_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score validation and test orders with per-kitchen ridge models, falling back to the global model."""
    examples = load_history_examples(spark, data_dir)
    models = KitchenModels.fit(examples)
    models.save(ModelRegistry(new_scratch_dir(spark, "training")))
    predictions_df = models.predict_vectors(only(examples.rows, "val", "test"))
    return predictions_df.select(
        "order_id",
        "kitchen_id",
        "split",
        "model_used",
        col(LABEL_COL).alias("actual"),
        "predicted",
    )


def train_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much a kitchen's recent prep time, order volume and queue length improve the ridge model."""
    return measure_history_features(load_split_history(spark, data_dir))


def baseline_backtest(
    spark: SparkSession, data_dir: str, n_folds: int = N_FOLDS
) -> DataFrame:
    """Return the error per time-series fold of a baseline that predicts each kitchen's mean prep time."""
    return backtest_kitchen_means(
        load_history_timeline(spark, data_dir, "kitchen_id", LABEL_COL), n_folds
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain after ingesting the landed exports, and promote the new model if it beats the serving ridge model."""
    history = OrderHistory(new_scratch_dir(spark, "history"))
    registry = ModelRegistry(new_scratch_dir(spark, "training"))
    history.start_from(load_raw_history(spark, data_dir))
    current_model = PrepTimeModel.fit(
        FeaturisedSplits.of(only(history.split(), "train")), Ridge()
    )
    registry.promote(registry.save(current_model).number)
    return create_small_df(
        spark,
        retrain(history, load_landed_files(spark, data_dir), registry),
        MODEL_COMPARISON_SCHEMA,
    )
