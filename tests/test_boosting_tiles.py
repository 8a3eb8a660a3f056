"""Tests comparing tiled boosting operations with a row-by-row reference, using synthetic orders."""

import gc
import pickle

import numpy as np
import pyarrow as pa
import pytest

from prepcast.models import boosting_tiles
from prepcast.models.boosting_tiles import (
    TreePaths,
    ResidualTarget,
    cut_into_tiles,
    histograms,
    opened,
    report,
)
from prepcast.models.thresholds import Thresholds
from prepcast.models.tree_nodes import (
    LEAF,
    TICKS_PER_SECOND,
    Splitter,
    draws,
    make_leaves,
    route,
)

N_ORDERS, N_COMMON, N_RARE = 3001, 12, 8
N_SIDES = 2 * (N_COMMON + N_RARE)
SPLIT_THRESHOLDS = Thresholds(
    np.arange(N_SIDES).repeat(5), np.tile(np.arange(2.0, 7), N_SIDES)
)


@pytest.fixture(scope="module")
def orders():
    rng = np.random.default_rng(3)
    sparse_values = rng.integers(-8, 8, (N_ORDERS, N_RARE)) * (
        rng.random((N_ORDERS, N_RARE)) < 0.1
    )
    values = np.hstack([rng.integers(1, 8, (N_ORDERS, N_COMMON)), sparse_values]) * 1.0
    values[::100] = 0
    entries = {
        "positions": [np.flatnonzero(row) for row in values],
        "values": [row[row != 0] for row in values],
    }
    return pa.record_batch(
        {"key": np.arange(N_ORDERS), "label": rng.normal(0, 900, N_ORDERS), **entries}
    )


def build_tiles(orders):
    return [
        opened(tuple(row.to_pylist()[0].values()))
        for row in cut_into_tiles(SPLIT_THRESHOLDS, [orders])
    ]


def test_encodes_value_as_index_of_highest_threshold_met(orders):
    expected = []
    for row, order in enumerate(orders[:200].to_pylist()):
        for position, value in zip(order["positions"], order["values"]):
            thresholds_met = np.flatnonzero(
                (SPLIT_THRESHOLDS.sides == 2 * position + (value < 0))
                & (SPLIT_THRESHOLDS.levels <= abs(value))
            )
            expected += [(row, code) for code in thresholds_met[-1:]]
    assert (
        list(
            zip(
                *SPLIT_THRESHOLDS.encode_by_order(
                    orders["positions"][:200], orders["values"][:200]
                )
            )
        )
        == expected
    )


def test_tiles_use_one_byte_per_dense_feature_value(orders):
    assert len(pickle.dumps(build_tiles(orders))) < N_ORDERS * (16 + N_COMMON + 3)


@pytest.mark.parametrize(
    "depth, row_share", [(0, 1.0), (1, 0.8), (4, 1.0), (None, 0.5)]
)
def test_histograms_aggregate_sampled_rows_of_selected_leaves(
    orders, depth, row_share, monkeypatch
):
    monkeypatch.setattr(boosting_tiles, "TILE_ORDERS", 500)
    sides = SPLIT_THRESHOLDS.sides
    entries = SPLIT_THRESHOLDS.encode(orders["positions"], orders["values"])
    ticks = np.rint(orders["label"].to_numpy() * 2 * TICKS_PER_SECOND).astype(np.int64)
    nodes = Splitter(sides, depth, 2, 1).grow(
        np.stack([ticks * 0 + 1, ticks * 0 + 1, ticks]), *entries, depth=0
    )
    selected_leaves, (leaf_by_row,) = np.flatnonzero(nodes["code"] == LEAF)[
        ::2
    ], *route(nodes, [0], sides, N_ORDERS, *entries)
    expected = np.zeros((2, len(nodes), len(sides) + 1), np.int64)
    for row in np.flatnonzero(draws(orders["key"].to_numpy(), 5) <= row_share * 2**64):
        expected[:, leaf_by_row[row], [*entries[1][entries[0] == row], -1]] += [
            [1],
            [ticks[row]],
        ]
    actual = histograms(
        ResidualTarget(5, 2.0, row_share),
        TreePaths.of(nodes, sides),
        selected_leaves,
        len(sides),
        build_tiles(orders),
    )
    assert np.array_equal(actual, expected[:, selected_leaves].reshape(2, -1))


def test_gc_skips_loaded_modules_after_histogram_pass():
    root = TreePaths.of(make_leaves(np.ones((3, 1)), 0), SPLIT_THRESHOLDS.sides)
    try:
        report(
            ResidualTarget(0, 1.0, 1.0),
            root,
            np.zeros(1, np.intp),
            len(SPLIT_THRESHOLDS.sides),
            [],
        )
        assert len(gc.get_objects()) < 1000
    finally:
        gc.unfreeze()
