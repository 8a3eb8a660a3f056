"""Order MinHash (Marçais et al., 2019): sketches that collide when texts share shingles in the same order."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from prepcast.llm.alignment import can_align
from prepcast.llm.ragged import RaggedArray
from prepcast.llm.words import GOLDEN_GAMMA, hash_ngrams, hash_words, mix64

# Absorbs floating-point error that could push a product such as 0.8 * 35 just above its exact integer value.
ROUNDING_TOLERANCE = 1e-9

_RANKS_PER_BATCH = 2**22


def label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Make duplicate shingles unique by mixing each one's occurrence index into its hash."""
    sorted_hashes = np.sort(shingles)
    if (sorted_hashes[1:] != sorted_hashes[:-1]).all():
        return shingles
    prior_counts = np.empty(len(shingles), np.uint64)
    prior_counts[np.argsort(shingles, kind="stable")] = np.arange(
        len(shingles)
    ) - np.searchsorted(sorted_hashes, sorted_hashes)
    return shingles + mix64(prior_counts)


@dataclass(frozen=True)
class OrderMinHash:
    """Near-duplicate detector for texts whose shingle sequences align with at least the given ``similarity``.

    Similarity is matches / (matches + insertions + deletions) in the optimal alignment. It equals the Jaccard
    similarity when the shared shingles appear in the same order, and is lower otherwise. Words are ASCII-lowercased
    before comparison. A three-shingle sketch collides for half of the pairs exactly at the threshold, so 32 sketches
    give a false negative rate of about one in a billion.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    sampled_shingles: int = 3
    sketches: int = 32
    seed: int = 42

    def shingles(self, texts: RaggedArray) -> list[np.ndarray]:
        """Return each text's shingle hashes in order. Empty texts and texts shorter than a shingle yield one hash."""
        return [
            hash_ngrams(words, min(len(words), self.shingle_words))
            for words in hash_words(texts, fold_case=True)
        ]

    @cached_property
    def _permutations(self) -> np.ndarray:
        """Random odd multipliers, each defining a permutation of the 32-bit integers."""
        return (
            np.random.default_rng(self.seed).integers(
                2**32, size=(self.sketches, 1), dtype=np.uint32
            )
            | 1
        )

    def sketch(self, shingles: np.ndarray) -> np.ndarray:
        """Return one key per permutation by hashing its lowest-ranked labelled shingles in text order."""
        labelled = label_occurrences(shingles)
        positions = np.empty((self.sampled_shingles, self.sketches), np.intp)
        batch_size = max(1, _RANKS_PER_BATCH // len(labelled))
        for start in range(0, self.sketches, batch_size):
            ranks = self._permutations[start : start + batch_size] * labelled.astype(
                np.uint32
            )
            for sample in positions:
                sample[start : start + batch_size] = min_positions = ranks.argmin(
                    axis=1
                )
                ranks[np.arange(len(ranks)), min_positions] = 2**32 - 1
        keys = np.arange(self.sketches, dtype=np.uint64)
        for sampled in labelled[np.sort(positions, axis=0)]:
            keys = keys * GOLDEN_GAMMA + sampled
        return keys.view(np.int64)

    def matches_needed(self, length: int, other_length: int | np.ndarray) -> np.ndarray:
        return np.ceil(
            self.similarity / (1 + self.similarity) * (length + other_length)
            - ROUNDING_TOLERANCE
        )

    def are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether two shingle sequences meet the threshold, skipping alignment if their overlap is too small."""
        min_matches = int(self.matches_needed(len(left), len(right)))
        shared = np.intersect1d(
            label_occurrences(left), label_occurrences(right), assume_unique=True
        )
        return len(shared) >= min_matches and can_align(
            left.tolist(), right.tolist(), min_matches
        )
