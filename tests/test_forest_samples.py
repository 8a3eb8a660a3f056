"""Tests for splitting and serializing the training samples of forest nodes, using synthetic orders."""

import numpy as np
import pyarrow as pa
import pytest

from prepcast.models import samples
from prepcast.models.samples import Sample, grow_subtree
from prepcast.models.thresholds import Thresholds
from prepcast.models.tree_nodes import Splitter, get_code_dtype

SPLIT_THRESHOLDS = Thresholds(
    np.repeat(np.arange(12), 30), np.tile(np.arange(1.0, 31), 12)
)


def make_random_sample(n_orders):
    rng = np.random.default_rng(n_orders)
    values = (
        rng.integers(-30, 30, (n_orders, 6)) * (rng.random((n_orders, 6)) < 0.4) * 1.0
    )
    sparse = pa.array([np.flatnonzero(row) for row in values]), pa.array(
        [row[row != 0] for row in values]
    )
    (row_ids, codes), weights = SPLIT_THRESHOLDS.encode_by_order(*sparse), rng.integers(
        1, 4, n_orders
    )
    sums = np.stack(
        [weights > 0, weights, weights * rng.integers(60_000, 7_000_000, n_orders)]
    )
    lengths = np.bincount(row_ids, minlength=n_orders)
    return Sample.of(
        sums, lengths, codes.astype(get_code_dtype(SPLIT_THRESHOLDS.sides))
    ), SPLIT_THRESHOLDS.encode(*sparse)


@pytest.mark.parametrize("sorted_orders", [0, 40])
@pytest.mark.parametrize("limits", [(None, 2, 1), (6, 10, 2)])
def test_histogram_subtraction_matches_sort_based_subtree(
    limits, sorted_orders, monkeypatch
):
    monkeypatch.setattr(samples, "SORTED_ORDERS", sorted_orders)
    (sample, entries), splitter = make_random_sample(500), Splitter(
        SPLIT_THRESHOLDS.sides, *limits
    )
    assert np.array_equal(
        grow_subtree(splitter, sample, 1), splitter.grow(sample.sums, *entries, depth=1)
    )


def test_sample_serializes_to_eleven_bytes_per_order_plus_two_per_entry():
    sample, _ = make_random_sample(500)
    serialized = pa.table(sample.as_row(3))
    assert serialized.nbytes < 11 * 500 + 2 * len(sample.codes) + 64
    deserialized = Sample.from_rows(serialized, SPLIT_THRESHOLDS.sides)
    assert all(
        np.array_equal(vars(deserialized)[name], array)
        for name, array in vars(sample).items()
    )


@pytest.mark.parametrize("step", [2, 9])
def test_inverted_index_builds_histogram_without_copying_large_nodes(step, monkeypatch):
    (sample, (row_ids, codes)), expected = make_random_sample(500), np.zeros(
        (len(SPLIT_THRESHOLDS.sides), 3), np.int64
    )
    np.add.at(
        expected,
        codes[row_ids % step == 0],
        sample.sums.T[row_ids[row_ids % step == 0]],
    )
    if step == 2:
        monkeypatch.setattr(Sample, "take", None)
    histogram = samples.empty_histogram(SPLIT_THRESHOLDS.sides)
    samples.InvertedIndex.of(sample).add_to(histogram, sample, np.arange(0, 500, step))
    bins, sums = samples.get_nonempty_bins(histogram)
    assert np.array_equal(bins, np.flatnonzero(expected[:, 0])) and np.array_equal(
        sums.T, expected[bins]
    )


def test_grow_subtree_drops_entries_no_split_can_use(monkeypatch):
    rng = np.random.default_rng(1)
    splitter = Splitter(SPLIT_THRESHOLDS.sides, None, 2, 1)
    passed_codes = []
    codes = np.column_stack(
        [np.full(200, 5), rng.integers(60, 63, 200), rng.integers(120, 180, 200)]
    )
    sums = np.stack(
        [*np.ones((2, 200), np.int64), rng.integers(60_000, 7_000_000, 200)]
    )
    sample = Sample.of(sums, np.full(200, 3), codes.ravel())
    original_grow = Splitter.grow
    expected = splitter.grow(sums, *sample.sorted_entries(), 0)
    monkeypatch.setattr(
        Splitter,
        "grow",
        lambda *args: passed_codes.extend(args[3]) or original_grow(*args),
    )
    assert np.array_equal(grow_subtree(splitter, sample, 0), expected)
    assert set(codes.ravel()) - set(passed_codes) == {5, 60}
