"""Read JSON exports of any size with the file-level validation of ``order_files``, without loading a file as one value."""

from functools import partial, reduce
from operator import and_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_size,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    every,
    json_object_keys,
    length,
    lit,
    size,
    substr,
    substring_index,
    translate,
    when,
)

from prepcast.functions.values import alias_columns
from prepcast.sources.json_objects import split_objects
from prepcast.sources.order_files import (
    AUDIT_COLUMNS,
    UnpackedFiles,
    refuse_files,
    unpack_whole_files,
    find_zero_byte_files,
)
from prepcast.sources.order_json import parse_order, raw_order_columns
from prepcast.sources.plain_objects import PLAIN_ORDER_TYPE, read_plain_orders
from prepcast.sources.schemas import ORDER_FIELDS
from prepcast.sources.scratch import materialize, stored_step
from prepcast.sources.tables import escape_glob_path, naming_missing, create_small_df

# Landed files larger than this are split across multiple tasks.
WHOLE_FILE_BYTES = 32 * 2**20


@stored_step
def _parse_objects(fragments: DataFrame, required: tuple[str, ...]) -> DataFrame:
    """Parse each object into raw order fields, plus the columns used to validate its file's layout."""
    text = col("text")
    order = col("order")
    preparsed = col("value")
    prefix = when(col("is_rest"), text).otherwise(substring_index(text, "{", 1))
    objects_df = split_objects(
        fragments, partial(read_plain_orders, required), PLAIN_ORDER_TYPE
    )
    stripped_df = objects_df.withColumn("lead", prefix).withColumn(
        "text", substr(text, length("lead") + 1)
    )
    # A null may be an explicit null or a missing key. Re-parse only objects with a null required field to tell which.
    is_complete = preparsed.isNotNull() | reduce(
        and_, (order[name].isNotNull() for name in required)
    )
    validation_cols = {
        "punctuation": translate("lead", " \t\r\n", ""),
        "has_own_line": (col("lead").contains("\n") | (col("record_no") == 1))
        & ~text.contains("\n"),
        "is_object": preparsed.isNotNull() | order.isNotNull(),
        "names": when(is_complete, lit(list(required))).otherwise(
            json_object_keys(text)
        ),
    }
    parsed_df = stripped_df.withColumn(
        "order", when(preparsed.isNull(), parse_order(text))
    )
    order_cols = {
        name: coalesce(preparsed[name], field)
        for name, field in zip(ORDER_FIELDS, raw_order_columns(order))
    }
    return parsed_df.select(
        "file_name",
        "record_no",
        "is_rest",
        *alias_columns(validation_cols | order_cols),
    )


def _audit_parsed_objects(
    objects_df: DataFrame, required: tuple[str, ...]
) -> DataFrame:
    """Return the ``status``, ``n_records`` and ``missing_fields`` of each file."""
    is_trailing = col("is_rest")
    n_records = count("*") - 1

    def matches_delimiters(opening: str, separator: str, closing: str) -> Column:
        is_first = col("record_no") == 1
        expected = (
            when(is_first & is_trailing, opening + closing)
            .when(is_first, opening)
            .when(is_trailing, closing)
            .otherwise(separator)
        )
        return every(
            col("punctuation").eqNullSafe(expected) & (is_trailing | col("is_object"))
        )

    is_array = matches_delimiters("[", ",", "]")
    is_object_or_jsonl = matches_delimiters("", "", "") & (
        (n_records == 1) | every(is_trailing | col("has_own_line"))
    )
    absent_fields = array_compact(
        array(
            *(
                when(count_if(array_contains("names", name)) == 0, name)
                for name in sorted(required)
            )
        )
    )
    status = (
        when(~is_array & ~is_object_or_jsonl, "malformed")
        .when(
            (n_records == 0)
            | (
                is_object_or_jsonl
                & (n_records == 1)
                & (F.max(array_size("names")) == 0)
            ),
            "empty",
        )
        .when(size(absent_fields) > 0, "missing_fields")
        .otherwise("ok")
    )
    audit_df = objects_df.groupBy("file_name").agg(
        status.alias("status"), absent_fields.alias("absent"), n_records.alias("n")
    )
    reported_count = when(
        col("status").isin("ok", "missing_fields"), col("n")
    ).otherwise(0)
    missing_fields = when(col("status") == "missing_fields", col("absent")).otherwise(
        array()
    )
    return audit_df.select(
        "file_name",
        "status",
        reported_count.alias("n_records"),
        missing_fields.alias("missing_fields"),
    )


def read_exports(
    spark: SparkSession, path: str, required: tuple[str, ...] = ORDER_FIELDS
) -> DataFrame:
    """Read raw orders from the JSON files under ``path``, with their ``file_name`` and 1-based ``record_no``.

    Each file's layout (single object, array of objects or JSON Lines) is detected from its content. Raise an error
    naming any file that is missing, empty or malformed, or in which a required field is absent from every object.
    """
    with naming_missing(path):
        fragments_df = spark.read.text(path, lineSep="}", recursiveFileLookup=True)
    objects_df = _parse_objects(fragments_df, required)
    zero_byte_df = find_zero_byte_files(fragments_df, objects_df).select(
        "file_name", lit("empty"), lit(0), array()
    )
    refuse_files(
        _audit_parsed_objects(objects_df, required)
        .union(zero_byte_df)
        .filter(col("status") != "ok")
        .orderBy("file_name")
    )
    return objects_df.filter(~col("is_rest")).select(
        "file_name", "record_no", *ORDER_FIELDS
    )


def _unpack_by_size(files: DataFrame, required: tuple[str, ...]) -> UnpackedFiles:
    spark = files.sparkSession
    is_large = col("n_bytes") > WHOLE_FILE_BYTES
    unpacked_small = unpack_whole_files(files.filter(~is_large), required)
    if not (
        large_files := files.filter(is_large).select("file_id", "file_name").collect()
    ):
        return unpacked_small
    file_ids_df = create_small_df(
        spark, large_files, "file_id BIGINT, file_name STRING"
    )
    fragments_df = spark.read.text(
        [escape_glob_path(unquote(file.file_name)) for file in large_files], lineSep="}"
    )
    objects_df = _parse_objects(fragments_df, required)
    audit_df = materialize(
        _audit_parsed_objects(objects_df, required)
        .join(file_ids_df, "file_name")
        .select(*AUDIT_COLUMNS)
    )
    # Safe to broadcast: at most one row per path, and Spark already holds the path list on the driver.
    valid_files_df = broadcast(audit_df.filter(col("status") == "ok"))
    records_df = (
        objects_df.filter(~col("is_rest"))
        .join(valid_files_df, "file_name")
        .select(*unpacked_small.records.columns)
    )
    return UnpackedFiles(
        unpacked_small.records.union(records_df), unpacked_small.audit.union(audit_df)
    )


def unpack_files(
    files: DataFrame, required: tuple[str, ...] = ORDER_FIELDS, strict: bool = False
) -> UnpackedFiles:
    """Parse and materialize the files. Invalid files yield no records, or raise an error naming them if ``strict``.

    Files may be of any size if the input has an ``n_bytes`` column, as provided by ``read_landed_files``.
    """
    unpacked = (
        _unpack_by_size(files, required)
        if "n_bytes" in files.columns
        else unpack_whole_files(files, required)
    )
    if strict:
        refuse_files(unpacked.rejected.orderBy("file_id", "file_name"))
    return unpacked
