"""Expressions that operate only on the stored entries of Spark ML vectors. All other entries are implicitly 0."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    lit,
    nanvl,
    sequence,
    size,
    unwrap_udt,
    zip_with,
)

from prepcast.functions.values import complex_literal, reused


def double_array_literal(values: Iterable[float]) -> Column:
    return complex_literal([float(value) for value in values], "array<double>")


def array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


@reused
def stored_values(vector: str) -> Column:
    return unwrap_udt(vector)["values"]


@reused
def stored_positions(vector: str) -> Column:
    """Return the indices of the stored values. Dense vectors have no index array, so they get the full range."""
    return coalesce(
        unwrap_udt(vector)["indices"], sequence(lit(0), size(stored_values(vector)) - 1)
    )


def dot(vector: str, weights: Column, missing: Column) -> Column:
    """Compute the dot product with the ``weights`` array, imputing NaN entries from the ``missing`` array."""

    def apply_weight(index: Column, value: Column) -> Column:
        return nanvl(value, missing[index]) * weights[index]

    return array_sum(
        zip_with(stored_positions(vector), stored_values(vector), apply_weight)
    )
