"""Skew-aware joins of per-key lookup tables, such as kitchen means, onto data with a few hot keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    try_divide,
    xxhash64,
)

from prepcast.concurrency import shared_property
from prepcast.session import shuffle_partitions

BROADCAST_LIMIT_BYTES = 32 * 2**20

_ROW_OVERHEAD_BYTES = 32


def salt_bucket_count(rows: DataFrame, row_fraction: Column) -> Column:
    """Return how many salt buckets a key with this fraction of the rows needs so none exceeds an average partition."""
    return greatest(ceil(row_fraction * shuffle_partitions(rows.sparkSession)), lit(1))


@dataclass(frozen=True)
class LookupTable:
    """A materialized table with one row per key, and a ``weight`` column holding the key's frequency.

    Lookup tables grow with the data, so the size is estimated first. A small table is broadcast. A large one
    uses a shuffle join in which hot keys are salted in proportion to their weight.
    """

    table: DataFrame
    keys: Sequence[str]
    weight: str

    @shared_property
    def _totals(self) -> Row:
        row_bytes = (
            octet_length(to_json(struct("*"))).cast("long") + _ROW_OVERHEAD_BYTES
        )
        return self.table.agg(
            F.sum(row_bytes).alias("bytes"), F.sum(self.weight).alias("weight")
        ).first()

    def attach(
        self, rows: DataFrame, salt_by: Sequence[str] = ("order_id",), how: str = "left"
    ) -> DataFrame:
        """Join the table onto ``rows`` by its keys. The ``salt_by`` columns should vary within a join key."""
        join_keys = list(self.keys)
        if (self._totals.bytes or 0) <= BROADCAST_LIMIT_BYTES:
            return rows.join(broadcast(self.table), join_keys, how)
        row_fraction = try_divide(self.weight, lit(self._totals.weight))
        lookup = self.table.withColumn("_ways", salt_bucket_count(rows, row_fraction))
        # Safe to broadcast: each hot key exceeds one partition's share, so there are fewer hot keys than partitions.
        hot_keys = broadcast(
            lookup.filter(col("_ways") > 1).select(*join_keys, "_ways")
        )
        salt = pmod(xxhash64(*salt_by), coalesce("_ways", lit(1)))
        salted_rows = (
            rows.join(hot_keys, join_keys, "left")
            .withColumn("_salt", salt)
            .drop("_ways")
        )
        replicated_lookup = lookup.withColumn(
            "_salt", explode(sequence(lit(0), col("_ways") - 1))
        ).drop("_ways")
        return salted_rows.join(replicated_lookup, [*join_keys, "_salt"], how).drop(
            "_salt"
        )


def anti_join_large_table(
    rows: DataFrame, large_table: DataFrame, key: str
) -> DataFrame:
    """Filter the materialized ``rows`` to those whose key is not in the much larger ``large_table``.

    A plain anti join would shuffle all of ``large_table``. Semi-joining it to the keys of ``rows`` first needs only
    a scan of its key column whenever Spark finds ``rows`` small enough to broadcast.
    """
    return rows.join(
        large_table.select(key).join(rows.select(key), key, "left_semi"),
        key,
        "left_anti",
    )
