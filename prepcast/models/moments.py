"""Moment (Gram) matrices: the sufficient statistics for solving ridge regression in closed form.

For each order, let z = (1, standardised features, label). The sum of the outer products of z is a small square
matrix whose size is independent of the number of orders. Tasks compute it per partition and Spark sums the partial
results. It can be reused for any penalty, and updated incrementally by adding or subtracting orders.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from prepcast.features.scaling import RAW_FEATURES_COL, Scaler, standardise
from prepcast.functions.values import alias_columns
from prepcast.functions.vectors import stored_positions, stored_values
from prepcast.sources.schemas import LABEL_COL


def moment_inputs(weight: Column | float = 1.0) -> list[Column]:
    """Return the input columns for ``accumulate_moments``."""
    entries = {
        "positions": stored_positions(RAW_FEATURES_COL),
        "values": stored_values(RAW_FEATURES_COL),
    }
    return alias_columns(
        {**entries, "label": col(LABEL_COL), "weight": lit(weight).cast("double")}
    )


def accumulate_moments(
    batches: Iterable[pa.RecordBatch], means: list[float], scales: list[float]
) -> np.ndarray:
    """Accumulate the moment matrix over one task's record batches."""
    moments = np.zeros((len(means) + 2, len(means) + 2))
    for batch in batches:
        raw_features = np.zeros((len(batch), len(means)))
        raw_features[
            batch["positions"].value_parent_indices(), batch["positions"].flatten()
        ] = batch["values"].flatten()
        z = np.column_stack(
            [
                np.ones(len(batch)),
                standardise(raw_features, means, scales),
                batch["label"],
            ]
        )
        moments += (z.T * batch["weight"].to_numpy()) @ z
    return moments


def compute_moments(
    rows: DataFrame, scaler: Scaler, weight: Column | float = 1.0
) -> np.ndarray:
    """Compute the moment matrix of labelled rows with raw feature vectors. A weight of -1 subtracts an order."""
    means = scaler.means
    scales = scaler.scales
    upper_indices = np.triu_indices(scaler.width + 2)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_moments = accumulate_moments(batches, means, scales)
        cells = partial_moments[np.triu_indices_from(partial_moments)]
        yield pa.record_batch(
            {"cell": np.flatnonzero(cells), "amount": cells[cells != 0]}
        )

    partial_sums = rows.select(*moment_inputs(weight)).mapInArrow(
        aggregate_partition, "cell BIGINT, amount DOUBLE"
    )
    sums = partial_sums.groupBy("cell").agg(F.sum("amount").alias("amount")).toArrow()
    row_indices, col_indices = (
        indices[sums["cell"].to_numpy()] for indices in upper_indices
    )
    moments = np.zeros((scaler.width + 2, scaler.width + 2))
    moments[row_indices, col_indices] = moments[col_indices, row_indices] = sums[
        "amount"
    ].to_numpy()
    return moments


def zero_out_features(moments: np.ndarray, positions: list[int]) -> np.ndarray:
    """Return the moments with the features at ``positions`` zeroed out, so that their fitted weights are 0."""
    mask = np.ones(len(moments))
    mask[np.add(positions, 1)] = 0
    return moments * np.outer(mask, mask)


def solve_ridge(moments: np.ndarray, alpha: float) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise the sum of squared errors with L2 penalty ``alpha``."""
    means = moments[0, 1:] / moments[0, 0]
    centred = moments[1:, 1:] - np.outer(moments[0, 1:], means)
    weights = np.linalg.solve(
        centred[:-1, :-1] + alpha * np.eye(len(means) - 1), centred[:-1, -1]
    )
    return float(means[-1] - means[:-1] @ weights), weights
