"""A minimal perfect hash function that maps n distinct keys to slots 0 to n - 1 without collisions.

Keys are hashed into a bit array with two bits per key. Keys that do not collide set their bit, and colliding keys
are rehashed into the next, smaller level. A key's slot is its rank: the number of set bits before its own. A lookup
probes 1.6 levels on average, regardless of the number of keys (Limasset et al., 2017).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol, Self

import numpy as np

from prepcast.llm.ragged import lengths_to_offsets
from prepcast.llm.words import mix64

# One 64-bit word of a level's bit array, and the number of set bits preceding it across all levels.
CELL_DTYPE = np.dtype([("bits", "<u8"), ("rank", "<i8")])

NO_SLOT = -1


class RecordArray(Protocol):
    """An in-memory or file-backed array."""

    def __getitem__(self, indices: np.ndarray) -> np.ndarray: ...


def _hash_to_bit_index(keys: np.ndarray, level: int, n_cells: int) -> np.ndarray:
    return (mix64(mix64(keys) + np.uint64(level)) % np.uint64(64 * n_cells)).astype(
        np.int64
    )


@dataclass(frozen=True)
class PerfectHash:
    level_cells: Sequence[int]
    cells: RecordArray

    @classmethod
    def build(cls, keys: np.ndarray) -> Self:
        """Build the hash function from a non-empty array of unsigned 64-bit keys."""
        keys, levels = np.unique(keys), []
        while len(keys):
            n_cells = len(keys) // 32 + 1
            bit_indices = _hash_to_bit_index(keys, len(levels), n_cells)
            is_singleton = np.bincount(bit_indices, minlength=64 * n_cells) == 1
            levels.append(np.packbits(is_singleton, bitorder="little").view("<u8"))
            keys = keys[~is_singleton[bit_indices]]
        bitmap = np.concatenate(levels)
        cells = np.rec.fromarrays(
            [bitmap, lengths_to_offsets(np.bitwise_count(bitmap))[:-1]],
            dtype=CELL_DTYPE,
        )
        return cls([len(level) for level in levels], cells)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's slot. Keys outside the build set map to ``NO_SLOT`` or to another key's slot."""
        slots = np.full(len(keys), NO_SLOT)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, n_cells in enumerate(self.level_cells):
            if not len(pending):
                break
            bit_indices = _hash_to_bit_index(keys[pending], level, n_cells)
            cells = self.cells[level_offset + bit_indices // 64]
            bit_masks = np.uint64(1) << (bit_indices % 64).astype(np.uint64)
            is_set = cells["bits"] & bit_masks != 0
            slots[pending[is_set]] = (
                cells["rank"] + np.bitwise_count(cells["bits"] & (bit_masks - 1))
            )[is_set]
            pending = pending[~is_set]
            level_offset = level_offset + n_cells
        return slots
