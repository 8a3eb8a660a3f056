"""Scoring jobs that apply a saved model to new raw orders to predict preparation times."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from prepcast.concurrency import run_concurrently
from prepcast.errors import InputError
from prepcast.models.explain import explain_predictions
from prepcast.models.model import PrepTimeModel
from prepcast.models.registry import load_model
from prepcast.operators.accuracy import compute_metrics, with_actuals
from prepcast.operators.audits import count_quality_warnings
from prepcast.operators.cleaning import clean_orders, has_keys, clean_new_orders
from prepcast.operators.predictions import clip_prediction, summarise_predictions
from prepcast.sources.folders import Folder, PathLike
from prepcast.sources.orders import OrderSource, read_orders
from prepcast.sources.schemas import PREDICTION_COL, SCORING_FIELDS
from prepcast.sources.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobResult:
    """A job's materialised output ``rows`` and its summary ``report``."""

    rows: DataFrame
    report: dict


def check_new_orders(raw_orders: DataFrame) -> JobResult:
    """Return the valid new orders, with counts of dropped rows and of data quality warnings in the remaining rows."""
    orders = materialize(clean_new_orders(raw_orders))
    (n_rows, n_with_keys), warning_counts = run_concurrently(
        raw_orders.sparkSession,
        raw_orders.agg(count("*"), count_if(has_keys())).first,
        count_quality_warnings(orders).first,
    )
    dropped_counts = {
        "n_null_key": n_rows - n_with_keys,
        "n_duplicate": n_with_keys - warning_counts.n_orders,
    }
    report = {"n_rows": n_rows, **dropped_counts, **warning_counts.asDict()}
    log.info("validated the new orders: %s", report)
    return JobResult(orders, report)


@dataclass(frozen=True)
class Predictor:
    """Applies a model of any type to orders given as a path, a DataFrame, a list or a single mapping."""

    spark: SparkSession
    model: PrepTimeModel

    @classmethod
    def load(
        cls, spark: SparkSession, model_path: PathLike, version: int | None = None
    ) -> Self:
        return cls(spark, load_model(Folder.at(spark, model_path), version))

    def _valid(self, source: OrderSource) -> DataFrame:
        return clean_new_orders(read_orders(self.spark, source, SCORING_FIELDS))

    def predict(self, source: OrderSource, clip: bool = True) -> DataFrame:
        """Return the ``order_id`` and predicted preparation time in seconds for each valid order."""
        return _select_predictions(self.model.predict(self._valid(source)), clip)

    def predict_one(self, order: Mapping, clip: bool = True) -> float:
        row = self.predict(order, clip).first()
        if row is None:
            raise InputError("the order has no order_id or no kitchen_id")
        return row[PREDICTION_COL]

    def explain(self, source: OrderSource) -> DataFrame:
        return explain_predictions(self.model, self._valid(source))

    def evaluate(self, source: OrderSource, *group_keys: str) -> DataFrame:
        """Compute the ten metrics on labelled orders, overall or by any order column, ``hour`` or ``num_items``."""
        predictions = with_actuals(
            self.model.predict(clean_orders(read_orders(self.spark, source)))
        )
        return compute_metrics(
            predictions.withColumn("model_type", lit(self.model.model_type)),
            ["model_type", *group_keys],
        )


def _select_predictions(scored_df: DataFrame, clip: bool) -> DataFrame:
    return scored_df.select(
        "order_id",
        (clip_prediction("predicted") if clip else col("predicted")).alias(
            PREDICTION_COL
        ),
    )


def score_orders(
    spark: SparkSession,
    source: OrderSource,
    model_path: PathLike,
    output: PathLike | None = None,
    version: int | None = None,
    clip: bool = True,
) -> JobResult:
    """Score every valid order and optionally write the predictions as JSON Lines to ``output``, which must not exist.

    The report contains input data quality counts, prediction statistics (count, mean, median, standard
    deviation and range) and the number of clipped predictions.
    """
    output_dir = None if output is None else Folder.at(spark, output)
    if output_dir and output_dir.exists():
        raise InputError(f"{output} exists already")
    model = Predictor.load(spark, model_path, version).model
    validated = check_new_orders(read_orders(spark, source, SCORING_FIELDS))
    scored_df = materialize(
        model.predict(validated.rows).select("order_id", "predicted")
    )
    predictions = _select_predictions(scored_df, clip)
    if output_dir:
        predictions.write.json(output_dir.path)
    with_model_type = scored_df.withColumn("model_type", lit(model.model_type))
    summary = summarise_predictions(
        with_model_type, ["model_type"], "predicted", clip
    ).collect()
    report = {
        "input": validated.report,
        "predictions": summary[0].asDict() if summary else {"n_orders": 0},
    }
    log.info("scored the orders: %s", report["predictions"])
    return JobResult(predictions, report)
