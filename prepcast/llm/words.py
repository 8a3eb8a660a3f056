"""64-bit hashing of words and n-grams for counting and comparison."""

import numpy as np
from xxhash import xxh3_64_intdigest

from prepcast.llm.ragged import RaggedArray

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_MAX_VECTORISED_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash slices of a byte array: short slices in vectorised eight-byte steps, long slices individually."""
    lengths = ends - starts
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def read_chunks(offset: int, spans: np.ndarray | slice) -> np.ndarray:
        return (
            uint64_windows[starts[spans] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[spans] - offset, 8)]
        )

    hashes = mix64(
        lengths.astype(np.uint64) * GOLDEN_GAMMA ^ read_chunks(0, slice(None))
    )
    remaining = np.flatnonzero(lengths > 8)
    for offset in range(8, _MAX_VECTORISED_BYTES, 8):
        hashes[remaining] = mix64(hashes[remaining] ^ read_chunks(offset, remaining))
        remaining = remaining[lengths[remaining] > offset + 8]
    for span in remaining:
        hashes[span] = xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def word_bounds(texts: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word, splitting on ASCII whitespace."""
    in_word = ~is_space(texts.values)
    prev_in_word = np.append(False, in_word)
    next_in_word = np.append(in_word, False)
    is_boundary = prev_in_word != next_in_word
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary & next_in_word), np.flatnonzero(
        is_boundary & prev_in_word
    )


def hash_words(texts: RaggedArray, fold_case: bool = False) -> RaggedArray:
    """Hash the words of each text, lowercasing ASCII letters first if ``fold_case`` is set."""
    data = texts.values
    if fold_case:
        data = data + ((data >= ord("A")) & (data <= ord("Z"))) * np.uint8(32)
    starts, ends = word_bounds(texts)
    return RaggedArray(
        hash_spans(data, starts, ends), np.searchsorted(starts, texts.offsets)
    )


def hash_ngrams(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each n-gram of ``length`` consecutive word hashes."""
    ngrams = np.zeros(max(len(word_hashes) - length + 1, 0), np.uint64)
    for offset in range(length):
        ngrams *= GOLDEN_GAMMA
        ngrams += word_hashes[offset : offset + len(ngrams)]
    return mix64(ngrams)
