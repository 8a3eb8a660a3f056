"""A self-contained prediction model: a regressor bundled with the fitted features it was trained on."""

from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from prepcast.concurrency import run_concurrently
from prepcast.errors import ModelError
from prepcast.features.feature_set import FittedFeatures
from prepcast.features.scaling import RAW_FEATURES_COL
from prepcast.models.catalog import get_learner
from prepcast.models.examples import FeaturisedSplits
from prepcast.models.interfaces import Learner, Regressor
from prepcast.operators.predictions import clip_prediction
from prepcast.sources.folders import Folder
from prepcast.sources.schemas import LABEL_COL, PREDICTION_COL
from prepcast.sources.tables import create_small_df

_MODEL_FILE = "model.json"


@dataclass(frozen=True)
class PrepTimeModel:
    learner: Learner
    features: FittedFeatures
    regressor: Regressor

    @classmethod
    def fit(cls, splits: FeaturisedSplits, model_type: str | Learner) -> Self:
        learner = get_learner(model_type)
        return cls(learner, splits.features, learner.fit(splits))

    @property
    def model_type(self) -> str:
        return self.learner.model_type

    def predict_vectors(self, rows: DataFrame, name: str = "predicted") -> DataFrame:
        """Add the unclipped prediction in seconds to rows that already have this model's raw feature vectors."""
        return self.regressor.predict(rows, self.features, name)

    def predict(self, orders: DataFrame, name: str = "predicted") -> DataFrame:
        """Add the unclipped prediction in seconds to a batch or streaming DataFrame of parsed orders."""
        return self.predict_vectors(self.features.with_raw_vector(orders), name).drop(
            RAW_FEATURES_COL
        )

    def quote(self, orders: DataFrame) -> DataFrame:
        """Add the customer-facing prediction, clipped to the plausible range."""
        return self.predict(orders, PREDICTION_COL).withColumn(
            PREDICTION_COL, clip_prediction(PREDICTION_COL)
        )

    def outcomes(self, rows: DataFrame) -> DataFrame:
        """Score rows from this model's ``FeaturisedSplits``, returning ``actual`` and ``predicted`` for evaluation."""
        columns = [
            "order_id",
            "kitchen_id",
            "split",
            col(LABEL_COL).alias("actual"),
            "predicted",
        ]
        return self.predict_vectors(rows).select(*columns)

    def ranked_importances(self) -> list[dict]:
        """Rank all features by descending importance, breaking ties by ascending position."""
        importances = self.regressor.importances()
        if importances is None:
            raise ModelError(f"a {self.model_type} model has no feature importances")
        ranking = sorted(
            range(len(importances)), key=lambda position: -importances[position]
        )
        return [
            {
                "position": i,
                "feature": self.features.names[i],
                "importance": importances[i],
                "importance_rank": rank,
            }
            for rank, i in enumerate(ranking, start=1)
        ]

    def importance_table(self, spark: SparkSession) -> DataFrame:
        schema = "position INT, feature STRING, importance DOUBLE, importance_rank INT"
        return create_small_df(spark, self.ranked_importances(), schema)

    def save_to(self, folder: Folder) -> None:
        run_concurrently(
            folder.spark,
            lambda: self.features.save_to(folder / "features"),
            lambda: self.regressor.save_to(folder / "regressor"),
        )
        if self.regressor.importances() is not None:
            folder.write_json("importances.json", self.ranked_importances())
        folder.write_json(
            _MODEL_FILE,
            {"model_type": self.model_type, "settings": asdict(self.learner)},
        )

    @classmethod
    def load_from(cls, folder: Folder) -> Self:
        metadata = folder.read_json(_MODEL_FILE)
        learner = get_learner(metadata["model_type"], **metadata["settings"])
        return cls(
            learner,
            FittedFeatures.load_from(folder / "features"),
            learner.load(folder / "regressor"),
        )
