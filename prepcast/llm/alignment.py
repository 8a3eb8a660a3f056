"""Bit-parallel banded sequence alignment, with each band column stored as a bit vector (Crochemore et al., 2001)."""

from collections.abc import Hashable, Sequence


def can_align(
    first: Sequence[Hashable], second: Sequence[Hashable], min_matches: int
) -> bool:
    """Check whether the longest common subsequence of two sequences has at least ``min_matches`` symbols.

    The threshold limits how many symbols of each sequence can be skipped, so only that band of diagonals is computed.
    ``unchanged`` is a bitmask of the cells in the current column whose match count equals that of the cell above.
    """
    max_deletions = len(first) - min_matches
    max_insertions = len(second) - min_matches
    if min(max_deletions, max_insertions) < 0:
        return False
    high_bit = 1 << (max_deletions + max_insertions)
    band_mask = unchanged = 2 * high_bit - 1
    matches_above_band = 0
    # Maps each symbol to the last row it occurred in and a bitmask of its positions in the band at that row.
    occurrences: dict[Hashable, tuple[int, int]] = {}
    for row in range(len(first) + max_insertions):
        if row < len(second):
            last_row, mask = occurrences.get(second[row], (row, 0))
            occurrences[second[row]] = row, (mask >> (row - last_row)) | high_bit
        if row >= max_insertions:
            matches_above_band = matches_above_band + 1 - (unchanged & 1)
            unchanged = (unchanged >> 1) | high_bit
            last_row, mask = occurrences.get(first[row - max_insertions], (row, 0))
            match_mask = unchanged & (mask >> (row - last_row))
            unchanged = (
                (unchanged + match_mask) | (unchanged - match_mask)
            ) & band_mask
    return matches_above_band + (band_mask ^ unchanged).bit_count() >= min_matches
