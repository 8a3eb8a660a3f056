"""Vectorised batch inference for boosted trees. Split conditions shared between trees are evaluated only once."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from prepcast.features.scaling import Scaler
from prepcast.models.boosting_tiles import (
    TILE_ORDERS,
    TreePaths,
    compute_split_bitmaps,
    bin_entries_by_feature,
    bitmaps_to_row_indices,
    get_code_spans,
)
from prepcast.models.thresholds import Thresholds, sparse_entries
from prepcast.models.tree_nodes import LEAF


@dataclass(frozen=True)
class TreeEnsemble:
    """A weighted ensemble of trees, each stored as a node array."""

    thresholds: Thresholds
    trees: Sequence[np.ndarray]
    weights: Sequence[float]

    def first(self, count: int) -> Self:
        return replace(self, trees=self.trees[:count], weights=self.weights[:count])

    def seconds(self, scaler: Scaler) -> Column:
        """Return the weighted sum of tree predictions for rows with raw feature vectors."""
        thresholds, trees = self.thresholds, []
        for nodes, weight in zip(self.trees, self.weights):
            leaves = np.flatnonzero(nodes["code"] == LEAF)
            trees.append(
                (
                    TreePaths.of(nodes, thresholds.sides),
                    leaves,
                    weight * nodes["seconds"][leaves],
                )
            )
        codes = np.unique(np.concatenate([paths.codes for paths, _, _ in trees]))
        spans = get_code_spans(codes, thresholds.sides)

        @arrow_udf("double")
        def sum_of_trees(positions: pa.Array, values: pa.Array) -> pa.Array:
            total = np.zeros(len(values))
            for start in range(0, len(values), TILE_ORDERS):
                tile = slice(start, start + TILE_ORDERS)
                split_bitmaps = compute_split_bitmaps(
                    bin_entries_by_feature(thresholds, positions[tile], values[tile]),
                    codes,
                    spans,
                )
                for paths, leaves, leaf_values in trees:
                    bitmaps = paths.reached(
                        split_bitmaps.take(np.searchsorted(codes, paths.codes), axis=0)
                    )
                    total[tile] += leaf_values.take(
                        bitmaps_to_row_indices(
                            bitmaps.take(leaves, axis=0), len(total[tile])
                        )
                    )
            return pa.array(total)

        return sum_of_trees(*sparse_entries(scaler))
