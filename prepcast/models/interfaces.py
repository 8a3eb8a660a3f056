"""Base classes for all model types. To add a type, implement both and register the learner in ``catalog``."""

from abc import ABC, abstractmethod
from collections.abc import Hashable, Iterator, Mapping, Sequence
from typing import ClassVar, Self

from pyspark.sql import DataFrame

from prepcast.features.feature_set import FittedFeatures
from prepcast.models.examples import FeaturisedSplits
from prepcast.sources.folders import Folder


class Regressor(ABC):
    """A fitted model that predicts prep time in seconds from features."""

    @abstractmethod
    def predict(
        self, rows: DataFrame, features: FittedFeatures, name: str
    ) -> DataFrame:
        """Add the unclipped prediction as column ``name`` to rows with raw feature vectors."""

    @abstractmethod
    def save_to(self, folder: Folder) -> None:
        """Save the model in the format that ``Learner.load`` reads."""

    def importances(self) -> list[float] | None:
        """Return each feature's share of the error reduction, or None if the model type does not support it."""
        return None


class Learner(ABC):
    """The hyperparameters of one model type, as a frozen dataclass. ``grid`` defines the search space for tuning."""

    model_type: ClassVar[str]
    grid: ClassVar[Mapping[str, Sequence]]
    # Most fits leave cores idle between jobs, so a search needs many concurrent trials to keep them busy.
    trials_at_once: ClassVar[int] = 12

    @property
    def passes(self) -> int:
        """Approximate number of passes over the training data per fit."""
        return 1

    @property
    def family(self) -> Hashable:
        """Grouping key for configurations whose models can all be derived from a single fit."""
        return self

    @property
    def identity(self) -> Hashable:
        """Key used to deduplicate equivalent configurations in a hyperparameter search."""
        return self

    def covering(self, family: Sequence[Self]) -> Self:
        """Return the configuration whose fit contains every model in ``family``, where self has the most ``passes``."""
        return self

    @abstractmethod
    def fit(self, splits: FeaturisedSplits) -> Regressor:
        """Fit a regressor on the training split."""

    def trial_fit(self, splits: FeaturisedSplits) -> Regressor:
        """Fit a regressor on the training split as one of many concurrent search trials."""
        return self.fit(splits)

    def part_of(self, full_model: Regressor) -> Regressor:
        """Derive the model that ``fit`` would produce from a ``full_model`` that contains it."""
        return full_model

    def trial_predictions(
        self, family: Sequence[Self], splits: FeaturisedSplits, rows: DataFrame
    ) -> Iterator[DataFrame]:
        """Fit once, then yield ``rows`` with a ``predicted`` column per configuration. Requires raw feature vectors."""
        full_model = self.covering(family).trial_fit(splits)
        return (
            learner.part_of(full_model).predict(rows, splits.features, "predicted")
            for learner in family
        )

    @abstractmethod
    def load(self, folder: Folder) -> Regressor:
        """Load a saved regressor of this model type."""
