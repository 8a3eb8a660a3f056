"""Spark ML estimator and fitted model that combine all feature extractors."""

from collections.abc import Sequence
from dataclasses import asdict
from functools import cached_property
from typing import Self

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.util import (
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame, SparkSession

from prepcast.concurrency import map_concurrently
from prepcast.errors import ModelError
from prepcast.features.basket import BasketComplexity
from prepcast.features.categories import KitchenTargetEncoder, OneHot
from prepcast.features.extractor import Extractor, load_extractor, save_extractor
from prepcast.features.scaling import RAW_FEATURES_COL, Scaler
from prepcast.features.subtotal import OrderValue
from prepcast.features.temporal import TimeOfOrder
from prepcast.features.text import ItemTfidf
from prepcast.sources.folders import Folder
from prepcast.sources.scratch import materialize
from prepcast.sources.tables import create_small_df

STANDARD_EXTRACTORS = (
    TimeOfOrder(),
    BasketComplexity(),
    ItemTfidf(),
    OrderValue(),
    KitchenTargetEncoder(),
    OneHot(),
)

_METADATA_FILE = "features.json"


def _feature_names(extractors: Sequence[Extractor]) -> list[str]:
    return [name for extractor in extractors for name in extractor.names()]


def _with_raw_vector(orders: DataFrame, extractors: Sequence[Extractor]) -> DataFrame:
    df, input_cols = orders, {}
    for extractor in extractors:
        df = extractor.prepare(df)
        columns = extractor.columns()
        # VectorAssembler needs vector sizes up front; the hint is ignored for scalar columns.
        size_hint = (
            {"ml_attr": {"num_attrs": len(extractor.names())}}
            if len(columns) == 1
            else None
        )
        for column in columns.values():
            name = f"_part_{len(input_cols)}"
            input_cols[name] = column.alias(name, metadata=size_hint)
    assembler = VectorAssembler(
        inputCols=list(input_cols), outputCol=RAW_FEATURES_COL, handleInvalid="keep"
    )
    return (
        assembler.transform(df.select(*orders.columns, *input_cols.values()))
        .drop(*input_cols)
        .withMetadata(RAW_FEATURES_COL, {})
    )


class FittedFeatures(Model, MLWritable, MLReadable):
    """Fitted extractors and their scaler. An order's features do not depend on other rows in the batch."""

    def __init__(self, extractors: Sequence[Extractor], scaler: Scaler):
        super().__init__()
        self.extractors, self.scaler = extractors, scaler

    @cached_property
    def names(self) -> list[str]:
        return _feature_names(self.extractors)

    def with_raw_vector(self, orders: DataFrame) -> DataFrame:
        """Add ``raw_features``, the unscaled sparse vector used as model input."""
        return _with_raw_vector(orders, self.extractors)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """Add ``features``, an array of standardised values in the same order as ``names``."""
        return (
            self.with_raw_vector(dataset)
            .withColumn("features", self.scaler.standardised())
            .drop(RAW_FEATURES_COL)
        )

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return each feature's index, name and training statistics."""
        scaler = self.scaler
        rows = zip(
            range(scaler.width),
            self.names,
            scaler.n_present,
            scaler.means,
            scaler.scales,
        )
        return create_small_df(
            spark,
            rows,
            "position INT, feature STRING, n_present BIGINT, mean DOUBLE, scale DOUBLE",
        )

    def save_to(self, folder: Folder) -> None:
        specs = [
            save_extractor(extractor, folder / f"block-{i}")
            for i, extractor in enumerate(self.extractors)
        ]
        folder.write_json(
            _METADATA_FILE,
            {"names": self.names, "extractors": specs, "scaler": asdict(self.scaler)},
        )

    @classmethod
    def load_from(cls, folder: Folder) -> Self:
        metadata = folder.read_json(_METADATA_FILE)
        extractors = [
            load_extractor(spec, folder / f"block-{i}")
            for i, spec in enumerate(metadata["extractors"])
        ]
        return cls(extractors, Scaler(**metadata["scaler"]))

    def write(self) -> MLWriter:
        """Return a writer so this model can be saved as a stage of a Spark ML ``PipelineModel``."""
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader()


class _StageWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.save_to(Folder(self.sparkSession, path))


class _StageReader(MLReader):
    def load(self, path: str) -> FittedFeatures:
        return FittedFeatures.load_from(Folder(self.sparkSession, path))


class FeatureSet(Estimator):
    """Estimator that fits a set of feature extractors and a scaler on parsed training orders."""

    def __init__(self, extractors: Sequence[Extractor] = STANDARD_EXTRACTORS):
        super().__init__()
        self.extractors = tuple(extractors)

    def plus(self, *extractors: Extractor) -> "FeatureSet":
        return FeatureSet((*self.extractors, *extractors))

    def transform(self, orders: DataFrame) -> DataFrame:
        raise ModelError("the features must be fitted before they are used")

    def _fit_extractors(self, train_df: DataFrame) -> list[Extractor]:
        return map_concurrently(
            train_df.sparkSession,
            lambda extractor: extractor.fit(train_df),
            self.extractors,
        )

    def _fit(self, dataset: DataFrame) -> FittedFeatures:
        extractors = self._fit_extractors(dataset)
        return _fit_scaling(extractors, _with_raw_vector(dataset, extractors))

    def fit_and_store(
        self, orders: DataFrame, is_train: Column, keep: Sequence[str]
    ) -> tuple[FittedFeatures, DataFrame]:
        """Fit on training rows and materialize all raw vectors with the ``keep`` columns to avoid recomputation."""
        extractors = self._fit_extractors(orders.filter(is_train))
        features_df = materialize(
            _with_raw_vector(orders, extractors).select(*keep, RAW_FEATURES_COL)
        )
        return _fit_scaling(extractors, features_df.filter(is_train)), features_df


def _fit_scaling(
    extractors: Sequence[Extractor], train_df: DataFrame
) -> FittedFeatures:
    return FittedFeatures(
        extractors, Scaler.fit(train_df, len(_feature_names(extractors)))
    )
