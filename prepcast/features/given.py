"""Passthrough features computed by an upstream step."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col

from prepcast.features.extractor import Extractor


@dataclass(frozen=True)
class PassthroughColumns(Extractor):
    """Pass through numeric columns, such as kitchen queue length. They must also be present at inference time."""

    given: Sequence[str]

    def columns(self) -> dict[str, Column]:
        return {name: col(name) for name in self.given}
