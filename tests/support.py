"""Helpers for reading and comparing results."""

import math
from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from prepcast.plans.catalog import QUERIES

TABLES = (
    "kitchen_orders",
    "new_orders",
    "order_files",
    "order_feed",
    "prediction_log",
    "saved_models",
)


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_column_by_key(
    rows: DataFrame | Iterable[dict], key_col: str, value_col: str
) -> dict:
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else list(rows)
    values_by_key = {row[key_col]: row[value_col] for row in rows}
    assert len(values_by_key) == len(rows), f"{key_col} is not unique"
    return values_by_key


def run_sql(data_dir: str | Path, statement: str) -> list[dict]:
    with duckdb.connect() as conn:
        for table in TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        result = conn.execute(statement)
        return [
            dict(zip((column[0] for column in result.description), row))
            for row in result.fetchall()
        ]


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _values_match(*pair, tolerance) for pair in zip(actual, expected)
        )
    return type(actual) is type(expected) and actual == expected


def _sort_key(row: dict) -> tuple:
    non_float_reprs = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_reprs, [
        value for value in row.values() if isinstance(value, float)
    ]


def assert_same_rows(
    actual: DataFrame | list[dict], expected: list[dict], tolerance: float = 1e-9
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within ``tolerance``."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        assert _values_match(
            list(actual_row.values()), list(expected_row.values()), tolerance
        ), f"{actual_row} instead of {expected_row}"


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_queries_concurrently(
    spark: SparkSession, data_dir: str, query_names: Iterable[str], **query_kwargs: dict
) -> dict[str, Future]:
    """Run the named queries concurrently with optional per-query kwargs. Each future holds a query's rows or error."""

    def run_query(name: str) -> list[dict]:
        return collect_rows(
            QUERIES[name](spark, data_dir, **query_kwargs.get(name, {}))
        )

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}
