"""Evaluation job that measures a saved model's accuracy on labelled orders."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from prepcast.jobs.score import JobResult
from prepcast.models.registry import load_model
from prepcast.operators.accuracy import compute_metrics_by_dimension, with_actuals
from prepcast.sources.folders import Folder, PathLike
from prepcast.sources.orders import require_columns
from prepcast.sources.schemas import LABEL_COL
from prepcast.sources.scratch import materialize

log = logging.getLogger(__name__)

# Maps each report dimension to its column.
DIMENSIONS = {"kitchen": "kitchen_id", "hour": "hour", "num_items": "num_items"}


def evaluate_model(
    model_path: PathLike,
    orders: DataFrame,
    dimensions: Mapping[str, str] = DIMENSIONS,
    group_keys: Sequence[str] = (),
    version: int | None = None,
) -> JobResult:
    """Compute the ten metrics for any saved model's unclipped predictions on parsed orders, overall and by dimension.

    A dimension can be any order column, ``hour`` or ``num_items``. Orders with a null dimension value are excluded from
    that dimension only. All metrics are grouped by ``group_keys``, such as the split. The model is not refitted.
    The report contains the overall metrics, including the number of zero labels excluded from ``mape``.
    """
    model = load_model(Folder.at(orders.sparkSession, model_path), version)
    require_columns(orders.columns, [LABEL_COL])
    predictions = with_actuals(model.predict(orders))
    required_cols = [*group_keys, *dimensions.values()]
    require_columns(predictions.columns, required_cols)
    eval_df = materialize(
        predictions.select(
            *dict.fromkeys(["order_id", "actual", "predicted", *required_cols])
        )
    )
    metrics_df = materialize(
        compute_metrics_by_dimension(eval_df, group_keys, dimensions)
    )
    overall = (
        metrics_df.filter(col("dimension") == "all")
        .drop("dimension", "group_name")
        .collect()
    )
    report = {
        "model_type": model.model_type,
        "overall": [row.asDict() for row in overall],
    }
    log.info("evaluated the model: %s", report)
    return JobResult(metrics_df, report)
