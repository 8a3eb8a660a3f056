"""Shared helpers for building column expressions."""

import json
from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    from_json,
    lit,
    struct,
    transform,
    try_divide,
    when,
)


def reused[Builder: Callable](build: Builder) -> Builder:
    """Cache an expression by SparkContext and arguments, since building each subexpression requires a JVM call."""
    cached = lru_cache(lambda spark_context, *args: build(*args))
    return wraps(build)(lambda *args: cached(SparkContext.getOrCreate(), *args))


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def let(value: Column | str, body: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive ``value`` once per row, regardless of how often ``body`` references it."""
    return transform(array(value), lambda x: body(x))[0]


def with_pushdown_barrier(value: Column) -> Column:
    """Return ``value`` unchanged, but block predicate pushdown so that downstream filters do not recompute it."""
    return explode(array(value))


def complex_literal(value: list | dict, data_type: str) -> Column:
    """Send an array or map literal to the JVM in one call. The optimiser constant-folds the JSON parsing."""
    return from_json(lit(json.dumps(value, default=str)), data_type)


def finite_or_null(column: Column | str) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    value = as_column(column).try_cast("double")
    return when(F.abs(value) < float("inf"), value)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(part * 100.0, total)


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def build_struct(**fields: Column) -> Column:
    return struct(*alias_columns(fields))
