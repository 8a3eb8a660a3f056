"""Vectorized counts and TF-IDF weights of ``item_terms`` per batch, without allocating a string per occurrence."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

COUNTS_SCHEMA = "term string, term_count long, doc_count long"

_SEPARATOR_TO_SPACE = bytes(
    byte if byte >= 128 or chr(byte).isalnum() or chr(byte) == "_" else ord(" ")
    for byte in range(256)
)


def _extract_term_occurrences(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the row index and term ID of each unigram and bigram in ``token_text`` values, and the terms by ID."""
    validity, offsets, data = texts.buffers()
    buffers = [
        validity,
        offsets,
        pa.py_buffer(bytes(data or b"").translate(_SEPARATOR_TO_SPACE)),
    ]
    word_lists = pc.ascii_split_whitespace(
        pa.Array.from_buffers(texts.type, len(texts), buffers, offset=texts.offset)
    )
    encoded = word_lists.flatten().dictionary_encode()
    words = encoded.dictionary.cast(pa.string())
    word_ids = encoded.indices.to_numpy().astype(np.int64)
    is_token = (pc.utf8_length(words).to_numpy() >= 2)[word_ids]
    row_indices = pc.list_parent_indices(word_lists).to_numpy()[is_token]
    word_ids = word_ids[is_token]
    is_same_row = row_indices[1:] == row_indices[:-1]
    bigrams = pa.array(
        (word_ids[:-1] * len(words) + word_ids[1:])[is_same_row]
    ).dictionary_encode()
    first_words, second_words = map(
        words.take, np.divmod(bigrams.dictionary.to_numpy(), len(words))
    )
    return (
        np.concatenate([row_indices, row_indices[1:][is_same_row]]),
        np.concatenate([word_ids, len(words) + bigrams.indices.to_numpy()]),
        pa.concat_arrays(
            [words, pc.binary_join_element_wise(first_words, second_words, " ")]
        ),
    )


def count_in_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield term counts and document frequencies for each batch."""
    for batch in batches:
        row_indices, term_ids, terms = _extract_term_occurrences(batch["text"])
        term_doc_keys, _ = np.unique(
            term_ids * len(batch) + row_indices, return_counts=True
        )
        counts = (
            np.bincount(ids, minlength=len(terms))
            for ids in (term_ids, term_doc_keys // len(batch))
        )
        yield pa.record_batch([terms, *counts], ["term", "term_count", "doc_count"])


def compute_tfidf_vectors(
    texts: pa.Array, vocabulary: list[str], idf: list[float]
) -> pa.Array:
    """Compute L2-normalised TF-IDF vectors over ``vocabulary``, in Spark ML sparse vector format."""
    row_indices, term_ids, terms = _extract_term_occurrences(texts)
    vocab_indices = (
        pc.index_in(terms, pa.array(vocabulary)).fill_null(-1).to_numpy()[term_ids]
    )
    flat_indices, counts = np.unique(
        (row_indices * len(vocabulary) + vocab_indices)[vocab_indices >= 0],
        return_counts=True,
    )
    row_indices, vocab_indices = np.divmod(flat_indices, len(vocabulary))
    weights = counts * np.take(idf, vocab_indices)
    weights /= np.sqrt(np.bincount(row_indices, weights * weights))[row_indices]
    offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1)).astype(np.int32)
    fields = {
        "type": np.zeros(len(texts), np.int8),
        "size": np.full(len(texts), len(vocabulary), np.int32),
        "indices": pa.ListArray.from_arrays(offsets, vocab_indices.astype(np.int32)),
        "values": pa.ListArray.from_arrays(offsets, weights),
    }
    return pa.record_batch(fields).to_struct_array()
