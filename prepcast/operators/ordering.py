"""Global ranks and running totals, computed without moving the table into a single partition.

A window over an entire table, or over one very large group, runs in a single task. Here rows are
range-partitioned into blocks at sampled values of the full sort key. Blocks are evenly sized regardless
of skew; each is processed independently, and only one summary row per block is collected.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    get,
    lead,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from prepcast.functions.values import complex_literal
from prepcast.session import shuffle_partitions
from prepcast.sources.scratch import materialize

BLOCK_ID = "_block"

_SAMPLED_KEYS_PER_BLOCK = 100


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order_by``.

    Spark also applies the ``row_number`` limit before the shuffle, so a heavily duplicated key
    shuffles at most one row per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def top_rows(df: DataFrame, order_by: Sequence[Column | str], top_n: int) -> DataFrame:
    """Return the first ``top_n`` rows by ``order_by``, with a leading ``position`` column.

    Each task emits only its local top rows.
    """
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(top_n).select(position.alias("position"), "*")


def partition_into_blocks(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``order_by`` and add a block id that is non-decreasing in that order.

    The boundaries come from a sample, so materialize the result before reading it twice.
    """
    return df.repartitionByRange(*order_by).withColumn(BLOCK_ID, spark_partition_id())


def with_block_number(
    df: DataFrame, order_by: Sequence[str], num_blocks: int
) -> DataFrame:
    """Add a block id like ``partition_into_blocks``, but by binary search over the boundaries, without repartitioning.

    Sampling is based on key hashes, so a retried task assigns the same block ids.
    """
    sort_key = struct(*order_by)
    sample = col("sample")
    is_sampled = (
        pmod(xxhash64(*order_by), lit(max(1, df.count())))
        < _SAMPLED_KEYS_PER_BLOCK * num_blocks
    )

    def get_lower_bound(block_id: Column) -> Column:
        return get(sample, (block_id / num_blocks * F.size(sample)).cast("int"))

    boundaries = (
        df.filter(is_sampled)
        .agg(sort_array(collect_set(sort_key)).alias("sample"))
        .select(transform(sequence(lit(0), lit(num_blocks - 1)), get_lower_bound))
    )
    df = df.withColumn(BLOCK_ID, lit(0))
    for bit in reversed(range((num_blocks - 1).bit_length())):
        candidate_id = col(BLOCK_ID) + 2**bit
        df = df.withColumn(
            BLOCK_ID,
            when(
                sort_key >= get(boundaries.scalar(), candidate_id), candidate_id
            ).otherwise(col(BLOCK_ID)),
        )
    return df


def _values_by_block(summaries: list[Row], field: str) -> list:
    """Return one field of the block summaries as a list indexed by block id, with 0 for empty blocks."""
    values = {summary[BLOCK_ID]: summary[field] for summary in summaries}
    return [values.get(block_id, 0) for block_id in range(max(values, default=0) + 1)]


@dataclass(frozen=True)
class Ranking:
    rows: DataFrame
    size: int


def rank_rows(
    df: DataFrame, order_by: Sequence[Column | str], rank_col: str
) -> Ranking:
    """Assign a global 1-based rank by ``order_by``, which must have no ties."""
    indexed = materialize(
        partition_into_blocks(df, order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(rank_col, monotonically_increasing_id())
    )
    summaries = (
        indexed.groupBy(BLOCK_ID)
        .agg(count("*").alias("size"), F.min(rank_col).alias("first"))
        .collect()
    )
    sizes = _values_by_block(summaries, "size")
    offsets = [
        first_rank - first_id
        for first_rank, first_id in zip(
            accumulate(sizes, initial=1), _values_by_block(summaries, "first")
        )
    ]
    rank = col(rank_col) + complex_literal(offsets, "array<bigint>")[col(BLOCK_ID)]
    return Ranking(indexed.withColumn(rank_col, rank).drop(BLOCK_ID), sum(sizes))


def running_totals(
    df: DataFrame, order_by: Sequence[str], value_cols: Sequence[str], keep: Column
) -> DataFrame:
    """Replace each of ``value_cols`` with its inclusive running total, and return the rows matching ``keep``.

    Values must not be null, and should be integers or decimals so that rounding error does not accumulate. The input
    is counted, sampled and then shuffled once, so it should come from a materialized table.
    """
    num_blocks = shuffle_partitions(df.sparkSession)
    block_window = Window.partitionBy(BLOCK_ID).orderBy(*order_by)
    cumulative_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative_sums = {name: F.sum(name).over(cumulative_window) for name in value_cols}
    local_totals = materialize(
        with_block_number(df, order_by, num_blocks)
        # Otherwise the window would hash-partition the block ids and assign several blocks to some tasks.
        .repartitionById(num_blocks, col(BLOCK_ID))
        .withColumns(
            {**cumulative_sums, "_closes": lead(BLOCK_ID).over(block_window).isNull()}
        )
        .filter(keep | col("_closes"))
    )
    block_totals = (
        local_totals.filter("_closes").select(BLOCK_ID, *value_cols).collect()
    )
    dtypes = dict(local_totals.dtypes)

    def get_block_offset(name: str) -> Column:
        return complex_literal(
            list(accumulate(_values_by_block(block_totals, name), initial=0)),
            f"array<{dtypes[name]}>",
        )[col(BLOCK_ID)]

    global_sums = {name: col(name) + get_block_offset(name) for name in value_cols}
    return local_totals.filter(keep).withColumns(global_sums).drop(BLOCK_ID, "_closes")
