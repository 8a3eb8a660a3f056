"""Linear models on the standardised features."""

from dataclasses import asdict, dataclass
from typing import ClassVar

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from prepcast.features.feature_set import FittedFeatures
from prepcast.features.scaling import RAW_FEATURES_COL
from prepcast.functions.vectors import dot, double_array_literal
from prepcast.models.examples import FeaturisedSplits
from prepcast.models.interfaces import Learner, Regressor
from prepcast.models.moments import solve_ridge
from prepcast.sources.folders import Folder
from prepcast.sources.schemas import LABEL_COL

_WEIGHTS_FILE = "weights.json"


def unscale_coefficients(
    intercept: float, weights: np.ndarray, means: list[float], scales: list[float]
) -> tuple[float, np.ndarray]:
    """Convert coefficients to the raw feature scale, so that scoring reads only a sparse vector's stored entries."""
    slopes = np.divide(weights, scales)
    return float(intercept - slopes @ means), slopes


@dataclass(frozen=True)
class LinearModel(Regressor):
    intercept: float
    weights: list[float]

    def predict(
        self, rows: DataFrame, features: FittedFeatures, name: str
    ) -> DataFrame:
        scaler = features.scaler
        offset, slopes = unscale_coefficients(
            self.intercept, self.weights, scaler.means, scaler.scales
        )
        return rows.withColumn(
            name,
            offset
            + dot(
                RAW_FEATURES_COL,
                double_array_literal(slopes),
                missing=double_array_literal(scaler.means),
            ),
        )

    def save_to(self, folder: Folder) -> None:
        folder.write_json(_WEIGHTS_FILE, asdict(self))


@dataclass(frozen=True)
class _RegularisedLearner(Learner):
    grid: ClassVar = {"alpha": (0.1, 1.0, 10.0, 100.0)}

    alpha: float = 1.0

    def load(self, folder: Folder) -> LinearModel:
        return LinearModel(**folder.read_json(_WEIGHTS_FILE))


class Ridge(_RegularisedLearner):
    """Minimise the sum of squared errors plus ``alpha`` times the squared L2 norm; solved exactly in one pass."""

    model_type = "ridge"

    def fit(self, splits: FeaturisedSplits) -> LinearModel:
        return self.solve(splits.moments)

    def solve(self, moments: np.ndarray) -> LinearModel:
        intercept, weights = solve_ridge(moments, self.alpha)
        return LinearModel(intercept, weights.tolist())


class Lasso(_RegularisedLearner):
    """Minimise half the mean squared error plus ``alpha`` times the L1 norm, which gives sparse weights."""

    model_type = "lasso"

    def fit(self, splits: FeaturisedSplits) -> LinearModel:
        # With up to 4,096 features Spark ML reads the rows once and iterates on their moments.
        regression = LinearRegression(
            labelCol=LABEL_COL,
            regParam=self.alpha,
            elasticNetParam=1.0,
            standardization=False,
            maxIter=5000,
            tol=1e-10,
        )
        standardised = array_to_vector(splits.features.scaler.standardised())
        spark_model = regression.fit(
            splits.train.select(LABEL_COL, standardised.alias("features"))
        )
        return LinearModel(
            spark_model.intercept, spark_model.coefficients.toArray().tolist()
        )
