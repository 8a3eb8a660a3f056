"""Content-defined chunking of text, and merging of per-chunk token ids into the exact full-text encoding."""

import numpy as np

from prepcast.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges
from prepcast.llm.tokens import Encoder, find_word_boundaries
from prepcast.llm.words import mix64

# The rolling hash shifts by one bit per byte, so its window size in bytes equals its width in bits.
_HASH_WINDOW = 32
_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)


def find_chunk_boundaries(texts: RaggedArray, mean_bytes: int) -> np.ndarray:
    """Return chunk boundary offsets: the text boundaries, plus positions where the gear hash is below a threshold.

    A cut point depends only on the bytes just before it, so a shared passage is split the same way in every document.
    Cut points never split a UTF-8 character, but often split a word.
    """
    hashes, width = _GEAR_TABLE[texts.values], 1
    while width < _HASH_WINDOW:
        hashes[width:] += hashes[:-width] << width
        width *= 2
    cuts = np.flatnonzero(hashes < 2**32 // mean_bytes)
    is_char_start = texts.values[cuts] & 0xC0 != 0x80
    cuts = cuts[
        is_char_start & (cuts - texts.offsets[texts.row_of(cuts)] >= _HASH_WINDOW)
    ]
    return np.union1d(cuts[np.diff(cuts, prepend=0) >= _HASH_WINDOW], texts.offsets)


def _matches_at_offsets(
    ids: np.ndarray, starts: np.ndarray, expected: RaggedArray
) -> np.ndarray:
    """Return whether each row of ``expected`` matches ``ids`` at the corresponding start offset."""
    actual = np.append(ids, -1).take(
        concat_ranges(starts, expected.lengths), mode="clip"
    )
    return expected.sum_by_row(actual != expected.values) == 0


def _get_boundary_ids(ids: RaggedArray, last: bool) -> np.ndarray:
    """Return the first or last id of each row. Empty rows return NaN so that they never compare equal."""
    indices = ids.offsets[1:] - 1 if last else ids.offsets[:-1]
    return np.append(ids.values, np.nan)[np.where(ids.lengths > 0, indices, -1)]


def reencode_chunk_boundaries(
    encoder: Encoder, texts: RaggedArray, bounds: np.ndarray, ids: RaggedArray
) -> RaggedArray:
    """Return full-text token ids, given the independently encoded ``ids`` of the chunks delimited by ``bounds``.

    A window of words around each cut point is re-encoded. The new ids replace the old ones once they match at both
    ends: each side of the window must reproduce its chunk's ids, and the full window must start and end with the
    same ids as those sides. Otherwise the window is doubled, up to the full text. Overlapping windows are merged.
    """
    cut_indices = np.flatnonzero(~np.isin(bounds, texts.offsets))
    text_offsets = ids.offsets[np.searchsorted(bounds, texts.offsets)]
    if not len(cut_indices):
        return RaggedArray(ids.values, text_offsets)
    cuts = bounds[cut_indices]
    word_bounds = find_word_boundaries(texts)
    rows = texts.row_of(cuts)
    text_starts = texts.offsets[rows]
    text_ends = texts.offsets[rows + 1]
    radius = np.full(len(cuts), 2)
    while True:
        starts = np.maximum(
            word_bounds.take(np.searchsorted(word_bounds, cuts) - radius, mode="clip"),
            text_starts,
        )
        ends = np.minimum(
            word_bounds.take(
                np.searchsorted(word_bounds, cuts, "right") + radius - 1, mode="clip"
            ),
            text_ends,
        )
        starts = np.minimum.accumulate(starts[::-1])[::-1]
        ends = np.maximum.accumulate(ends)
        is_disjoint = starts[1:] >= ends[:-1]
        is_first, is_last = np.append(True, is_disjoint), np.append(is_disjoint, True)
        window_starts, window_ends = starts[is_first], ends[is_last]
        left_ids, right_ids, window_ids = (
            encoder.encode(RaggedArray.gather(texts.values, start, end))
            for start, end in (
                (window_starts, cuts[is_first]),
                (cuts[is_last], window_ends),
                (window_starts, window_ends),
            )
        )
        stale_from, stale_to = (
            ids.offsets[cut_indices[is_first]] - left_ids.lengths,
            ids.offsets[cut_indices[is_last]] + right_ids.lengths,
        )
        left_matches = _matches_at_offsets(ids.values, stale_from, left_ids)
        left_matches &= _get_boundary_ids(left_ids, last=False) == _get_boundary_ids(
            window_ids, last=False
        )
        right_matches = _matches_at_offsets(
            ids.values, stale_to - right_ids.lengths, right_ids
        )
        right_matches &= _get_boundary_ids(right_ids, last=True) == _get_boundary_ids(
            window_ids, last=True
        )
        converged = (left_matches | (window_starts == text_starts[is_first])) & (
            right_matches | (window_ends == text_ends[is_last])
        )
        if converged.all():
            break
        radius[~converged[np.cumsum(is_first) - 1]] *= 2

    unchanged = (
        ids.values[start:end]
        for start, end in zip([0, *stale_to], [*stale_from, len(ids.values)])
    )
    spliced = np.concatenate(
        [
            next(unchanged),
            *(part for pair in zip(window_ids, unchanged) for part in pair),
        ]
    )
    length_deltas = np.bincount(
        rows[is_first], window_ids.lengths - (stale_to - stale_from), len(texts)
    )
    return RaggedArray(
        spliced, text_offsets + lengths_to_offsets(length_deltas.astype(np.int64))
    )
