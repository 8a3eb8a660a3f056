"""Train, val and test splits of exact sizes, and time-ordered folds.

A quantile sketch approximates each split boundary, and only the sort keys near it are ranked. The boundary keys
become literals, so split or fold membership is a row-level predicate and the orders themselves are never
sorted or joined.
"""

import math
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from prepcast.config import N_FOLDS, SEED, TEST_FRACTION, TRAIN_FRACTION, VAL_FRACTION
from prepcast.errors import InputError
from prepcast.functions.times import whole_seconds
from prepcast.functions.values import alias_columns, build_struct
from prepcast.operators.ordering import rank_rows, top_rows
from prepcast.sources.schemas import PLACED_AT_COL
from prepcast.sources.scratch import materialize

SPLITS = ("train", "val", "test")

# Number of quantile buckets the orders are divided into. The sketch's rank error is one tenth of a bucket.
_RANGE_BUCKETS = 1000
# Maximum number of candidate boundary keys to rank in a single step.
FEW_KEYS = 100_000


class SortedOrders:
    """Materialized orders with an ordering defined by a sort key, with ties broken by ascending ``order_id``.

    ``approx_key`` must be numeric and non-decreasing in that ordering.
    """

    def __init__(
        self,
        materialized_df: DataFrame,
        sort_key: Mapping[str, Column],
        approx_key: Column,
    ):
        self.orders = materialized_df
        self._rough = approx_key.cast("double")
        self._key = {**sort_key, "order_id": col("order_id")}
        levels = expr(
            f"array({', '.join(f'{level / _RANGE_BUCKETS}D' for level in range(_RANGE_BUCKETS + 1))})"
        )
        sketch = percentile_approx(self._rough, levels, 10 * _RANGE_BUCKETS)
        self.size, self._edges = materialized_df.agg(F.count("*"), sketch).first()

    def _surely_around(self, rank: int) -> tuple[float, float]:
        low = (rank - 1) * _RANGE_BUCKETS // self.size - 1
        high = rank * _RANGE_BUCKETS // self.size + 2
        return self._edges[low] if low > 0 else -math.inf, (
            self._edges[high] if high < _RANGE_BUCKETS else math.inf
        )

    def up_to(self, ranks: Iterable[int]) -> dict[int, Column]:
        """Map each rank to a predicate matching the orders at or before that rank."""
        predicates = dict.fromkeys(ranks, lit(False))
        key_ranges = {rank: self._surely_around(rank) for rank in predicates if rank}
        if not key_ranges:
            return predicates
        is_candidate = reduce(
            or_, (self._rough.between(*key_range) for key_range in key_ranges.values())
        )
        skipped_aggs = (
            count_if(~is_candidate & (self._rough < low))
            for low, _ in key_ranges.values()
        )
        n_candidates, *skipped_counts = self.orders.agg(
            count_if(is_candidate), *skipped_aggs
        ).first()
        rank_by_position = {
            rank - count: rank for rank, count in zip(key_ranges, skipped_counts)
        }

        candidates_df = self.orders.filter(is_candidate).select(
            *alias_columns(self._key)
        )
        sort_cols = list(self._key)
        ranked_df = (
            top_rows(candidates_df, sort_cols, n_candidates)
            if n_candidates <= FEW_KEYS
            else rank_rows(candidates_df, sort_cols, "position").rows
        )
        string_cols = [col(name).cast("string") for name in sort_cols]
        dtypes = dict(candidates_df.dtypes)
        for row in (
            ranked_df.filter(col("position").isin(*rank_by_position))
            .select("position", *string_cols)
            .collect()
        ):
            boundary_key = build_struct(
                **{name: lit(row[name]).cast(dtypes[name]) for name in sort_cols}
            )
            predicates[rank_by_position[row.position]] = (
                build_struct(**self._key) <= boundary_key
            )
        return predicates

    def cut(self, train_end: int, val_end: int) -> DataFrame:
        """Add a ``split`` column, ending the train and val splits at the given ranks (inclusive)."""
        predicates = self.up_to([train_end, val_end])
        split = (
            when(predicates[train_end], "train")
            .when(predicates[val_end], "val")
            .otherwise("test")
        )
        return self.orders.withColumn("split", split)


class Timeline(SortedOrders):
    """Orders ranked by placement time, nulls last, to prevent future data from leaking into training."""

    def __init__(self, orders: DataFrame, is_stored: bool = False):
        sort_key = {"undated": isnull(PLACED_AT_COL), PLACED_AT_COL: col(PLACED_AT_COL)}
        seconds = whole_seconds(PLACED_AT_COL)
        super().__init__(
            orders if is_stored else materialize(orders),
            sort_key,
            coalesce(seconds, lit(math.inf)),
        )
        self.n_train = math.floor(TRAIN_FRACTION * self.size)
        self._val_end = math.floor((TRAIN_FRACTION + VAL_FRACTION) * self.size)
        self.split_sizes = dict(
            zip(
                SPLITS,
                (self.n_train, self._val_end - self.n_train, self.size - self._val_end),
            )
        )

    def split(self) -> DataFrame:
        return self.cut(self.n_train, self._val_end)

    def _fold_edges(self, n_folds: int) -> list[int]:
        """Return fold edges, or [] if there are too few orders. Fold i trains up to edge i - 1 and validates up to edge i."""
        if n_folds < 1:
            raise InputError("the number of folds must be at least 1")
        fold_size = self.n_train // (n_folds + 1)
        return (
            [
                self.n_train - n_remaining * fold_size
                for n_remaining in range(n_folds, -1, -1)
            ]
            if fold_size
            else []
        )

    def in_folds(self, n_folds: int = N_FOLDS) -> DataFrame:
        """Return the train split with each order's validation ``fold``, or no rows if there are too few orders.

        A fold trains on all orders with a lower fold number. The earliest orders get fold 0 and are used only for training.
        """
        edges = self._fold_edges(n_folds) or [0]
        predicates = self.up_to(edges)
        fold = coalesce(
            *(when(predicates[edge], fold_id) for fold_id, edge in enumerate(edges))
        )
        return self.orders.filter(predicates[edges[-1]]).withColumn("fold", fold)

    def fold_members(self, n_folds: int = N_FOLDS) -> DataFrame:
        """Return one row for each order in each fold, with the order's ``time_rank`` and ``role``."""
        edges = self._fold_edges(n_folds) or [0, 0]
        folds = [
            build_struct(fold=lit(fold_id), start=lit(start), end=lit(end))
            for fold_id, (start, end) in enumerate(zip(edges, edges[1:]), start=1)
        ]
        rank = col("rank")
        role = when(rank <= col("start"), "train").otherwise("val")
        ranked_df = rank_rows(
            self.orders.select(*alias_columns(self._key)), list(self._key), "rank"
        ).rows
        return (
            ranked_df.select("order_id", rank, inline(array(*folds)))
            .filter(rank <= col("end"))
            .select("fold", "order_id", rank.alias("time_rank"), role.alias("role"))
        )


def split_by_time(orders: DataFrame) -> DataFrame:
    """Add a chronological ``split`` column: the earliest 70% of orders are train, the next 15% val, the rest test."""
    return Timeline(orders).split()


def split_at_random(orders: DataFrame, seed: int = SEED) -> DataFrame:
    """Add a random ``split`` column with exact sizes, using a seeded hash of ``order_id`` for reproducibility."""
    order_hash = xxhash64(lit(seed), "order_id")
    sorted_orders = SortedOrders(materialize(orders), {"draw": order_hash}, order_hash)
    n_train_val = sorted_orders.size - math.ceil(TEST_FRACTION * sorted_orders.size)
    n_val = math.ceil(n_train_val * (VAL_FRACTION / (TRAIN_FRACTION + VAL_FRACTION)))
    return sorted_orders.cut(n_train_val - n_val, n_train_val)


def only(orders: DataFrame, *splits: str) -> DataFrame:
    return orders.filter(col("split").isin(*splits))
