"""Feature extractor base class and serialization helpers."""

import pkgutil
from abc import ABC, abstractmethod
from dataclasses import dataclass, fields
from typing import Self

from pyspark.sql import Column, DataFrame

from prepcast.errors import ModelError
from prepcast.sources.folders import Folder


@dataclass(frozen=True)
class Extractor(ABC):
    """Base class for computing a group of features from parsed orders.

    To add features, subclass this as a frozen dataclass and pass an instance to ``FeatureSet``. The
    fields hold its parameters and fitted state. They are saved with the model, so they must be
    JSON-serializable or, for state that grows with the data, DataFrames.
    """

    def fit(self, train_df: DataFrame) -> Self:
        """Return a copy fitted on the training orders. Stateless extractors return ``self``."""
        return self

    def prepare(self, orders: DataFrame) -> DataFrame:
        """Add any intermediate columns that ``columns`` depends on, for example by joining a lookup table."""
        return orders

    @abstractmethod
    def columns(self) -> dict[str, Column]:
        """Return numeric columns (null if missing), or a single vector column with one element per feature name."""

    def names(self) -> list[str]:
        return list(self.columns())

    def transform(self, orders: DataFrame) -> DataFrame:
        return self.prepare(orders).withColumns(self.columns())

    def learnt[T](self, value: T | None) -> T:
        """Return a fitted field's value, or raise ``ModelError`` if ``fit`` has not set it."""
        if value is None:
            raise ModelError(f"{type(self).__name__} must be fitted before it is used")
        return value


def save_extractor(extractor: Extractor, folder: Folder) -> dict:
    """Write the extractor's DataFrame fields to ``folder`` and return its remaining state as JSON metadata."""
    values = {field.name: getattr(extractor, field.name) for field in fields(extractor)}
    tables = {
        name: values.pop(name)
        for name in list(values)
        if isinstance(values[name], DataFrame)
    }
    return {
        "class": f"{type(extractor).__module__}:{type(extractor).__qualname__}",
        "values": values,
        "tables": {
            name: (folder / name).write_table(table).schema.jsonValue()
            for name, table in tables.items()
        },
    }


def load_extractor(metadata: dict, folder: Folder) -> Extractor:
    try:
        extractor_cls = pkgutil.resolve_name(metadata["class"])
    except (ImportError, AttributeError) as error:
        raise ModelError(
            f"the feature extractor {metadata['class']} cannot be imported"
        ) from error
    if not (isinstance(extractor_cls, type) and issubclass(extractor_cls, Extractor)):
        raise ModelError(f"{metadata['class']} is not a feature extractor")
    tables = {
        name: (folder / name).read_table(schema)
        for name, schema in metadata["tables"].items()
    }
    return extractor_cls(**metadata["values"], **tables)
