"""Read input tables stored in one data directory as ``<name>.parquet`` files or directories."""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from prepcast.errors import InputError

_BATCH_BYTES_PER_CORE = 256 * 2**20


@contextmanager
def naming_missing(path: str) -> Iterator[None]:
    """Convert Spark errors for a missing or empty path into a user-facing ``InputError``."""
    try:
        yield
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise InputError(f"no orders found at {path}") from error
        raise


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    """Stream a table in size-limited micro-batches, reading existing files first and then new ones."""
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    # The file stream source rejects a single-file path but accepts a glob matching only that path.
    return reader.parquet(f"{escape_glob_path(str(data_dir))}/{{{name}.parquet}}")


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with few partitions across all cores before expensive per-row work; leave others unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping | Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame (e.g. one row per feature) via Arrow, so reading it starts no Python workers."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def read_parquet_dirs(
    spark: SparkSession, paths: Sequence[str], schema: str
) -> DataFrame:
    """Read multiple Parquet directories, returning an empty DataFrame if ``paths`` is empty."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_small_df(spark, [], schema)
    )
