"""Read raw orders from a DataFrame, Parquet, JSON files or Python objects."""

import json
import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    json_object_keys,
    monotonically_increasing_id,
    struct,
    when,
)

from prepcast.errors import InputError
from prepcast.sources.order_exports import read_exports
from prepcast.sources.order_json import parse_order, raw_order_columns
from prepcast.sources.schemas import INGEST_SEQ_COL, ORDER_FIELDS
from prepcast.sources.scratch import materialize, materialize_with_id
from prepcast.sources.tables import naming_missing

type OrderSource = DataFrame | str | os.PathLike | Mapping | Sequence[Mapping]

FORMATS = ("parquet", "jsonl", "json")


def require_columns(columns: Sequence[str], required: Sequence[str]) -> None:
    missing = sorted(set(required) - set(columns))
    if missing:
        raise InputError(f"missing required columns: {', '.join(missing)}")


def read_orders(
    spark: SparkSession,
    source: OrderSource,
    required: tuple[str, ...] = ORDER_FIELDS,
    file_format: str | None = None,
) -> DataFrame:
    """Read raw orders with the ``required`` fields and an ``ingest_seq`` column giving the ingestion order.

    Unless ``file_format`` is set, the format is inferred from the extension: ``.parquet`` is Parquet,
    ``.jsonl`` is JSON Lines, and anything else is JSON in any layout. Large files are split across tasks
    in either JSON format, but ``jsonl`` needs fewer passes. Empty or malformed input raises an error.
    """
    if isinstance(source, DataFrame):
        orders = source
    elif isinstance(source, str | os.PathLike):
        orders = _read_path(spark, os.fspath(source), required, file_format)
    else:
        orders = _read_python_objects(
            spark, [source] if isinstance(source, Mapping) else source, required
        )
    require_columns(orders.columns, required)
    if orders.isEmpty():
        raise InputError("the input holds no orders")
    return (
        orders
        if INGEST_SEQ_COL in orders.columns
        else materialize_with_id(orders, INGEST_SEQ_COL)
    )


def _read_path(
    spark: SparkSession, path: str, required: tuple[str, ...], file_format: str | None
) -> DataFrame:
    with naming_missing(path):
        match file_format or path.rstrip("/").rpartition(".")[2]:
            case "parquet":
                return _read_parquet(spark, path)
            case "jsonl":
                return _read_json_lines(spark, path, required)
            case _:
                records = read_exports(spark, path, required)
                return records.select(
                    struct("file_name", "record_no").alias(INGEST_SEQ_COL),
                    *ORDER_FIELDS,
                )


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    if INGEST_SEQ_COL in df.columns:
        return df
    return df.withColumn(
        INGEST_SEQ_COL, struct("_metadata.file_path", "_metadata.row_index")
    )


def _read_json_lines(
    spark: SparkSession, path: str, required: tuple[str, ...]
) -> DataFrame:
    line, order = col("value"), col("order")
    ingest_seq = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    lines = materialize(
        spark.read.text(path, recursiveFileLookup=True)
        .filter(line.rlike(r"[^ \t]"))
        .select(
            ingest_seq.alias(INGEST_SEQ_COL),
            parse_order(line).alias("order"),
            json_object_keys(line).alias("keys"),
        )
        .select(
            INGEST_SEQ_COL,
            "keys",
            order.isNull().alias("broken"),
            *raw_order_columns(order),
        )
    )
    validation = lines.agg(
        F.min(when(col("broken"), col(INGEST_SEQ_COL)["file_path"])).alias(
            "broken_file"
        ),
        *(bool_or(array_contains("keys", name)).alias(name) for name in required),
    ).first()
    if validation.broken_file:
        raise InputError(
            f"unusable order files, starting with: {validation.broken_file} (malformed)"
        )
    return lines.drop(
        "keys", "broken", *(name for name in required if validation[name] is False)
    )


def _read_python_objects(
    spark: SparkSession, records: Sequence[Mapping], required: tuple[str, ...]
) -> DataFrame:
    """Read Python objects through the JSON parser so the same rules apply as for JSON files."""
    if records:
        require_columns([name for order in records for name in order], required)
    json_rows = [
        (index, _serialise_order(order)) for index, order in enumerate(records)
    ]
    return (
        spark.createDataFrame(json_rows, f"{INGEST_SEQ_COL} BIGINT, text STRING")
        .select(INGEST_SEQ_COL, parse_order(col("text")).alias("order"))
        .select(INGEST_SEQ_COL, *raw_order_columns(col("order")))
    )


def _serialise_order(order: Mapping) -> str:
    """Serialise an order to strict JSON, converting timestamps to strings and NaN or infinity to null."""
    return json.dumps(
        json.loads(json.dumps(dict(order), default=str), parse_constant=lambda _: None)
    )
