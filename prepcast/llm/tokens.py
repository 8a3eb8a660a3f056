"""Cached tokenization that produces the same ids as the ``tokenizers`` library at a fraction of the cost.

A tokenizer that splits on whitespace encodes each word independently, so each Python worker caches recent words
and calls the library only on cache misses.
"""

import os
from collections.abc import Callable
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from prepcast.llm.ragged import RaggedArray, lengths_to_offsets
from prepcast.llm.words import hash_spans, is_space
from prepcast.sources.folders import PathLike

# The dtype of token ids in binary columns. Read them with ``numpy.frombuffer(ids, TOKEN_ID_DTYPE)``.
TOKEN_ID_DTYPE = "<u4"

# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
_UNICODE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]

_PROBE_TEXT = (
    " It's one of the best,  in the end.\n\nAnd 12 345 (café) ... \t of a\r\nkind "
)


def resolve_tokenizer_path(name: str, folder: PathLike | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def find_word_boundaries(texts: RaggedArray) -> np.ndarray:
    """Return the byte offsets of text boundaries and of unambiguous transitions from non-whitespace to whitespace."""
    data = texts.values
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space(data[1:]) & (data[:-1] > 0x20)
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    is_boundary[after_multibyte] = ~np.isin(
        data[after_multibyte - 2], _UNICODE_SPACE_BYTES
    )
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


class Encoder:
    """A tokenizer wrapper with a fixed-size word cache. Encodes without special tokens, truncation or padding.

    Falls back to encoding whole texts if word-by-word and whole-text encodings of a probe text differ.
    """

    def __init__(self, tokenizer: Tokenizer, cache_bits: int = 22):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._slots = np.zeros(
            2**cache_bits, [("word", "u8"), ("start", "i4"), ("end", "i4")]
        )
        self._ids = np.empty(2 ** (cache_bits + 1), np.int32)
        self._used = 0
        probe = RaggedArray.from_arrow(pa.array([_PROBE_TEXT]))
        ids_by_word = self._ask_library(
            RaggedArray(probe.values, find_word_boundaries(probe))
        )
        self._splits_at_spaces = np.array_equal(
            ids_by_word.values, self._ask_library(probe).values
        )

    def encode(self, texts: RaggedArray) -> RaggedArray:
        """Encode each text, given as UTF-8 bytes, into token ids."""
        if self._used > 2 * len(self._slots):
            self._slots[:], self._used = 0, 0
        boundaries = (
            find_word_boundaries(texts)
            if self._splits_at_spaces
            else np.unique(texts.offsets)
        )
        word_hashes = hash_spans(texts.values, boundaries[:-1], boundaries[1:])
        slot_indices = (word_hashes & (len(self._slots) - 1)).view(np.int64)
        entries = self._slots.take(slot_indices)
        cache_misses = np.flatnonzero(entries["word"] != word_hashes)
        _, first_indices, inverse = np.unique(
            word_hashes[cache_misses], return_index=True, return_inverse=True
        )
        unique_misses = cache_misses[first_indices]
        new_entries = self._store(
            word_hashes[unique_misses],
            self._ask_library(
                RaggedArray.gather(
                    texts.values,
                    boundaries[unique_misses],
                    boundaries[unique_misses + 1],
                )
            ),
        )
        self._slots[slot_indices[unique_misses]], entries[cache_misses] = (
            new_entries,
            new_entries[inverse],
        )
        ids_by_word = RaggedArray.gather(self._ids, entries["start"], entries["end"])
        return RaggedArray(
            ids_by_word.values,
            ids_by_word.offsets[np.searchsorted(boundaries, texts.offsets)],
        )

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each row of token ids into text, including special tokens. Unknown ids are skipped."""
        in_vocab = (ids.values >= 0) & (ids.values < len(self._vocabulary))
        if not in_vocab.all():
            ids = RaggedArray(
                ids.values[in_vocab], lengths_to_offsets(ids.sum_by_row(in_vocab))
            )
        if self._tokenizer.decoder is not None:
            rows = [row.tolist() for row in ids]
            return pa.array(
                self._tokenizer.decode_batch(rows, skip_special_tokens=False),
                pa.string(),
            )
        # Without a decoder, the library joins tokens with spaces.
        tokens = pa.ListArray.from_arrays(
            pa.array(ids.offsets, pa.int32()), self._vocabulary.take(ids.values)
        )
        return pc.binary_join(tokens, " ")

    @cached_property
    def _vocabulary(self) -> pa.Array:
        return pa.array(
            map(self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())),
            pa.string(),
        )

    def _ask_library(self, texts: RaggedArray) -> RaggedArray:
        strings = [
            text.decode(errors="replace")
            for text in texts.to_binary("u1").to_numpy(zero_copy_only=False)
        ]
        rows = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        return RaggedArray(
            np.fromiter(chain.from_iterable(rows), np.int32),
            lengths_to_offsets(np.fromiter(map(len, rows), int)),
        )

    def _store(self, word_hashes: np.ndarray, ids: RaggedArray) -> np.ndarray:
        offsets = self._used + ids.offsets
        if offsets[-1] > len(self._ids):
            self._ids = np.resize(self._ids, offsets[-1])
        self._ids[offsets[0] : offsets[-1]], self._used = ids.values, offsets[-1]
        return np.rec.fromarrays(
            [word_hashes, offsets[:-1], offsets[1:]], dtype=self._slots.dtype
        )


BroadcastEncoder = Callable[[], Encoder]


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: PathLike
) -> BroadcastEncoder:
    """Broadcast a tokenizer file and return a function that tasks call to get the worker-local encoder.

    The encoder is stored in the broadcast value, so its cache is reused across tasks and released when the job ends.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def get_worker_encoder() -> Encoder:
        state = broadcast.value
        if "encoder" not in state:
            # Disable tokenizer parallelism because Spark already runs a task on every core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            state["encoder"] = Encoder(Tokenizer.from_str(state["definition"]))
        return state["encoder"]

    return get_worker_encoder
