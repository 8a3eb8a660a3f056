"""Hash-bucketed Parquet tables that support key lookups without a full scan.

Each file is sorted by a hash bucket of the key and has small pages. A filter on the buckets of the lookup keys is
pushed down to Parquet's page index, which skips all other pages.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from prepcast.sources.folders import Folder

BUCKET = "_bucket"

_NUM_BUCKETS = 2**16
_PAGE_ROWS = 1024
# Above this many buckets the predicate is too large to compile, so fall back to a full table scan.
_MAX_FILTER_BUCKETS = 512
# Longer IN lists are pushed down to the page index only as a min/max range.
_MAX_IN_LIST_SIZE = 10


def _bucket_id(keys: Sequence[str]) -> Column:
    return pmod(xxhash64(*keys), lit(_NUM_BUCKETS)).cast("int")


def write_bucketed(
    folder: Folder, df: DataFrame, keys: Sequence[str], regroup: bool = True
) -> DataFrame:
    """Write ``df`` with a ``BUCKET`` column and read it back. ``regroup`` repartitions so no bucket spans files."""
    df = df.withColumn(BUCKET, _bucket_id(keys))
    partitioned_df = df.repartitionByRange(BUCKET) if regroup else df
    partitioned_df.sortWithinPartitions(BUCKET).write.option(
        "parquet.page.row.count.limit", _PAGE_ROWS
    ).parquet(folder.path)
    return folder.read_table(df.schema.jsonValue())


def _build_bucket_predicate(buckets: Sequence[int]) -> str:
    """Build a SQL predicate that does a binary search over the sorted bucket IDs."""
    if len(buckets) <= _MAX_IN_LIST_SIZE:
        return f"{BUCKET} IN ({', '.join(map(str, buckets))})" if buckets else "false"
    low = buckets[: len(buckets) // 2]
    high = buckets[len(buckets) // 2 :]
    return f"({BUCKET} < {high[0]} AND {_build_bucket_predicate(low)} OR {BUCKET} >= {high[0]} AND {_build_bucket_predicate(high)})"


def prune_buckets(
    table_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prune a bucketed table to the buckets of the keys in ``lookup_df``. The result may include other keys."""
    bucket_rows = (
        lookup_df.select(_bucket_id(keys).alias(BUCKET))
        .distinct()
        .orderBy(BUCKET)
        .take(_MAX_FILTER_BUCKETS + 1)
    )
    return (
        table_df
        if len(bucket_rows) > _MAX_FILTER_BUCKETS
        else table_df.filter(
            _build_bucket_predicate([row[BUCKET] for row in bucket_rows])
        )
    )
