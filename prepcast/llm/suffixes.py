"""A word-level sparse suffix array: suffix sampling, and repeat detection within a partition of the suffixes.

A *window* is a sequence of words of the minimum passage length. Its *anchor* is its minimiser, the n-gram
within it that has the smallest hash. Identical windows have the same anchor at the same offset, so the suffixes
that start at anchors, about one in eighteen, suffice to find every repeated window.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from prepcast.llm.ragged import RaggedArray, concat_ranges
from prepcast.llm.words import hash_ngrams, mix64

_POSITION_BITS = 32


class Anchors(NamedTuple):
    """Each anchor's hash, its word position, and the word range (``starts`` to ``ends``) covered by its windows."""

    keys: np.ndarray
    positions: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def select_anchors(words: RaggedArray, window_size: int) -> Anchors:
    """Select the anchors of all windows contained in a single text, breaking hash ties by leftmost position."""
    ngram_size = max(1, window_size // 3)
    ngram_hashes = hash_ngrams(words.values, ngram_size)
    sliding_min = (ngram_hashes >> _POSITION_BITS << _POSITION_BITS) | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    span = 1
    ngrams_per_window = window_size - ngram_size + 1
    while span < ngrams_per_window:
        step = min(span, ngrams_per_window - span)
        sliding_min = np.minimum(sliding_min[:-step], sliding_min[step:])
        span = span + step
    window_starts = concat_ranges(
        words.offsets[:-1], np.maximum(words.lengths - window_size + 1, 0)
    )
    positions = (sliding_min[window_starts] & (2**_POSITION_BITS - 1)).view(np.int64)
    first = np.flatnonzero(np.diff(positions, prepend=-1))
    last = np.flatnonzero(np.diff(positions, append=-1))
    return Anchors(
        ngram_hashes[positions[first]].view(np.int64),
        positions[first],
        window_starts[first],
        window_starts[last] + window_size,
    )


@dataclass(frozen=True)
class SuffixMatches:
    """Window match results, indexed by suffix and by how many words before the anchor the window starts."""

    is_repeat: np.ndarray
    is_first: np.ndarray
    hashes: np.ndarray


def match_suffixes(
    contexts: RaggedArray, left_lengths: np.ndarray, ranks: np.ndarray, window_size: int
) -> SuffixMatches:
    """Find each suffix's windows that also occur in an earlier suffix, meaning one with a lower value in ``ranks``.

    ``contexts`` holds the word hashes around each anchor, ``left_lengths`` of which precede it. Sorting makes suffixes
    with a common prefix adjacent, and the longest common prefix (LCP) of neighbours gives the match length to the
    right. Matches are then extended left one word at a time, with each step requiring one word fewer on the right.
    """
    anchors = contexts.offsets[:-1] + left_lengths
    right_lengths = contexts.lengths - left_lengths
    columns = np.arange(window_size)
    suffixes = contexts.values.take(anchors[:, None] + columns, mode="clip") * (
        columns < right_lengths[:, None]
    )
    order = np.argsort(suffixes.view(f"S{suffixes.itemsize * window_size}").ravel())
    word_matches = (suffixes[order[1:]] == suffixes[order[:-1]]) & (
        columns < right_lengths[order[1:], None]
    )
    lcp = np.append(0, np.logical_and.accumulate(word_matches, axis=1).sum(axis=1))
    right_hashes = np.cumsum(mix64(suffixes + columns.astype(np.uint64)), axis=1)

    matches = SuffixMatches(
        *(np.zeros(suffixes.shape, dtype) for dtype in (bool, bool, np.uint64))
    )
    left_hashes = np.zeros(len(contexts), np.uint64)
    for n_left in range(left_lengths.max() + 1):
        left_hashes = mix64(
            left_hashes + contexts.values.take(anchors - n_left, mode="clip")
        )
        n_right = window_size - n_left
        in_bounds = (left_lengths[order] >= n_left) & (right_lengths[order] >= n_right)
        candidates = order[in_bounds]
        prefix_ids = np.cumsum(lcp < n_right, dtype=np.uint64)[in_bounds]
        group_keys, group_ids = np.unique(
            left_hashes[candidates] + prefix_ids, return_inverse=True
        )
        min_ranks = np.full(len(group_keys), ranks.max())
        np.minimum.at(min_ranks, group_ids, ranks[candidates])
        is_repeat = ranks[candidates] > min_ranks[group_ids]
        matches.is_repeat[candidates, n_left], matches.is_first[candidates, n_left] = (
            is_repeat,
            ~is_repeat,
        )
        matches.hashes[candidates, n_left] = (
            mix64(left_hashes[candidates]) + right_hashes[candidates, n_right - 1]
        )
    return matches
