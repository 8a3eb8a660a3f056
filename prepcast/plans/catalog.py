"""Registry of all named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from prepcast.plans import (
    accuracy,
    exploration,
    features,
    intake,
    items,
    scoring,
    streams,
    training,
    workload,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        intake,
        features,
        exploration,
        workload,
        items,
        accuracy,
        training,
        scoring,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
