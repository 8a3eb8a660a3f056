"""Parse and validate exported JSON order files: a single object, an array of objects, or JSON Lines.

The functions take files as rows of ``file_id``, ``file_name`` and ``body``, either from a table or
from ``read_landed_files``. Each file is accepted or rejected as a whole.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    exists,
    lit,
    pmod,
    posexplode_outer,
    regexp_replace,
    shiftleft,
    unix_millis,
    when,
)

from prepcast.errors import InputError
from prepcast.functions.strict_json import as_array_of_objects, field_names
from prepcast.functions.values import complex_literal
from prepcast.sources.folders import Folder
from prepcast.sources.order_json import parse_order_array, raw_order_columns
from prepcast.sources.schemas import ORDER_FIELDS
from prepcast.sources.scratch import materialize
from prepcast.sources.tables import create_small_df

AUDIT_COLUMNS = ("file_id", "file_name", "status", "n_records", "missing_fields")
AUDIT_SCHEMA = "file_id BIGINT, file_name STRING, status STRING, n_records BIGINT, missing_fields ARRAY<STRING>"

# Matches an empty string, array or object, ignoring JSON whitespace.
_EMPTY_JSON_PATTERN = r"\A[ \t\r\n]*+(?:\[[ \t\r\n]*+\]|\{[ \t\r\n]*+\})?[ \t\r\n]*+\z"

_NAME_HASH_BITS = 20
_MAX_FILES_IN_ERROR = 5


def _file_id(mtime_millis: Column, file_name: Column) -> Column:
    return (
        shiftleft(mtime_millis, _NAME_HASH_BITS)
        + pmod(F.hash(file_name), 2**_NAME_HASH_BITS)
    ).alias("file_id")


def find_zero_byte_files(scan_df: DataFrame, loaded_df: DataFrame) -> DataFrame:
    """Return the ``file_name`` of each file that ``scan_df`` listed but skipped, i.e. with no rows in ``loaded_df``."""

    def normalize_uris(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "file_name", regexp_replace("file_name", r"\A(\w+):///", "$1:/")
        )

    input_files_df = create_small_df(
        scan_df.sparkSession, zip(scan_df.inputFiles()), "file_name STRING"
    )
    return normalize_uris(input_files_df).join(
        normalize_uris(loaded_df.select("file_name").distinct()),
        "file_name",
        "left_anti",
    )


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per file under ``path``, including ``n_bytes``. File IDs are stable and ordered by landing time.

    A file is opened only if ``body`` is selected and its ID passes the filters. Zero-byte files, such as
    failed uploads, have an empty body.
    """

    def get_mtime_millis(uri: str) -> int:
        fs, file_path = Folder(spark, unquote(uri)).hadoop()
        return fs.getFileStatus(file_path).getModificationTime()

    scan_df = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    file_name = col("_metadata.file_path")
    file_id = _file_id(unix_millis("_metadata.file_modification_time"), file_name)
    body = col("content").cast("string").alias("body")
    size = col("_metadata.file_size").alias("n_bytes")
    files_df = scan_df.select(file_id, file_name.alias("file_name"), body, size)
    zero_byte_files = [
        (get_mtime_millis(uri), uri)
        for (uri,) in find_zero_byte_files(scan_df, files_df).collect()
    ]
    zero_byte_df = create_small_df(
        spark, zero_byte_files, "landed BIGINT, file_name STRING"
    )
    return files_df.union(
        zero_byte_df.select(
            _file_id(col("landed"), col("file_name")), "file_name", lit(""), lit(0)
        )
    )


def _parse_and_audit(files_df: DataFrame, required: tuple[str, ...]) -> DataFrame:
    """Return the audit columns for each file, plus the parsed ``records`` of valid files."""
    body, text, records, absent_fields, status = map(
        col, ("body", "text", "records", "absent", "status")
    )
    # A null may be an explicit null or a missing key. Re-parse only files with no complete record to tell which.
    has_complete_record = exists(
        records,
        lambda order: reduce(and_, (order[name].isNotNull() for name in required)),
    )
    absent_fields_expr = array_except(
        complex_literal(sorted(required), "array<string>"), field_names(text)
    )
    status_expr = (
        when(body.isNull() | body.rlike(_EMPTY_JSON_PATTERN), "empty")
        .when(records.isNull(), "malformed")
        .when(F.size(absent_fields) > 0, "missing_fields")
        .otherwise("ok")
    )
    return (
        files_df.withColumn("text", as_array_of_objects(body))
        .withColumn("records", parse_order_array(text))
        .withColumn("absent", when(~has_complete_record, absent_fields_expr))
        .withColumn("status", status_expr)
        .select(
            "file_id",
            "file_name",
            status,
            when(status.isin("ok", "missing_fields"), F.size(records))
            .otherwise(0)
            .cast("long")
            .alias("n_records"),
            when(status == "missing_fields", absent_fields)
            .otherwise(array())
            .alias("missing_fields"),
            when(status == "ok", records).alias("records"),
        )
    )


def audit_files(
    files_df: DataFrame, required: tuple[str, ...] = ORDER_FIELDS
) -> DataFrame:
    """Return each file's validation status: ``ok``, ``empty``, ``malformed`` or ``missing_fields``.

    A field is missing if its key appears in none of the file's objects.
    """
    return _parse_and_audit(files_df, required).select(*AUDIT_COLUMNS)


@dataclass(frozen=True)
class UnpackedFiles:
    """Parse result: ``records`` holds the raw orders from valid files, and ``audit`` has one row per input file."""

    records: DataFrame
    audit: DataFrame

    @property
    def rejected(self) -> DataFrame:
        return self.audit.filter(col("status") != "ok")


def refuse_files(rejected_df: DataFrame) -> None:
    """Raise ``InputError`` if any files were rejected, listing the first few and their errors."""
    if sample_files := rejected_df.take(_MAX_FILES_IN_ERROR):
        errors = (
            f"{file.file_name} ({' '.join([file.status, *file.missing_fields])})"
            for file in sample_files
        )
        raise InputError(f"unusable order files, starting with: {', '.join(errors)}")


def unpack_whole_files(
    files_df: DataFrame, required: tuple[str, ...] = ORDER_FIELDS
) -> UnpackedFiles:
    """Parse each file as a single value and materialize the result. Invalid files yield no records."""
    parsed_df = materialize(
        _parse_and_audit(files_df, required)
        .select(*AUDIT_COLUMNS, posexplode_outer("records").alias("at", "order"))
        .select(
            *AUDIT_COLUMNS,
            (col("at") + 1).alias("record_no"),
            *raw_order_columns(col("order")),
        )
    )
    return UnpackedFiles(
        records=parsed_df.filter(col("status") == "ok").select(
            "file_id", "file_name", "record_no", *ORDER_FIELDS
        ),
        audit=parsed_df.filter(
            col("record_no").isNull() | (col("record_no") == 1)
        ).select(*AUDIT_COLUMNS),
    )
