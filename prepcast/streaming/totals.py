"""Running totals, updated incrementally by each micro-batch."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepcast.sources.keyed_table import KeyedTable
from prepcast.sources.scratch import temporary_table


@contextmanager
def new_totals(
    table: KeyedTable, amounts: DataFrame, version: int
) -> Iterator[DataFrame]:
    """For each key in ``amounts``, yield the sums of its non-key columns plus the totals stored before ``version``."""
    sum_exprs = [
        F.sum(name).alias(name) for name in amounts.columns if name not in table.keys
    ]
    with temporary_table(
        table.folder.spark, amounts.groupBy(*table.keys).agg(*sum_exprs)
    ) as deltas:
        previous_totals = table.read(before=version, keys_of=deltas).select(
            *deltas.columns
        )
        yield deltas.union(previous_totals).groupBy(*table.keys).agg(*sum_exprs)
