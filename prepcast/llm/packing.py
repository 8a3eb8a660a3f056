"""Sequence packing by power-of-two decomposition, without padding or crossing document boundaries."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, col, crc32, desc, lit

from prepcast.errors import InputError
from prepcast.llm.documents import select_texts
from prepcast.llm.ragged import RaggedArray, lengths_to_offsets, iter_text_blocks
from prepcast.llm.tokens import TOKEN_ID_DTYPE, broadcast_encoder
from prepcast.operators.ordering import rank_rows
from prepcast.sources.folders import PathLike
from prepcast.sources.scratch import materialize_with_id


def power_of_two_lengths(totals: np.ndarray, max_length: int) -> RaggedArray:
    """Split each total into as many ``max_length`` chunks as fit, plus one chunk per set bit of the remainder."""
    sizes = max_length >> np.arange(max_length.bit_length())
    counts = totals[:, None] // sizes
    counts[:, 1:] &= 1
    return RaggedArray(
        np.repeat(np.tile(sizes, len(totals)), counts.ravel()),
        lengths_to_offsets(counts.sum(axis=1)),
    )


def pack_documents(
    docs: DataFrame, tokenizer: PathLike, end_id: int, max_length: int = 2048
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the ids into sequences with power-of-two lengths.

    Returns one row per sequence: ``doc_id``, ``start`` within the document, ``length``, the document's token count
    ``doc_tokens``, ``ids`` as little-endian uint32 values and their checksum ``ids_crc32``. ``bucket`` is log2(length).
    ``sequence_id`` is zero-based and ordered by descending length, then document and start, so a training batch is a
    contiguous id range. ``offset`` is always 0 because each chunk fills its sequence.

    A null or empty text yields one sequence containing only ``end_id``. Duplicate rows are packed into separate
    sequences. Rows with a null id are dropped, other columns are ignored, and empty input returns an empty result.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise InputError(f"max_length must be a power of two, not {max_length}")
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer)

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block, texts in iter_text_blocks(batches):
            ids = get_encoder().encode(texts).ended_with(end_id)
            lengths = power_of_two_lengths(ids.lengths, max_length)
            chunks = RaggedArray(ids.values, lengths_to_offsets(lengths.values))
            doc_indices = lengths.owners
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(doc_indices),
                    "start": chunks.offsets[:-1] - ids.offsets[doc_indices],
                    "length": lengths.values,
                    "doc_tokens": ids.lengths[doc_indices],
                    "ids": chunks.to_binary(TOKEN_ID_DTYPE),
                }
            )

    chunked = select_texts(docs).mapInArrow(
        tokenize_and_split,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )
    sequences = materialize_with_id(
        chunked.withColumn("ids_crc32", crc32("ids")), "piece"
    )
    sort_keys = [desc("length"), "doc_id", "start", "doc_tokens", "ids_crc32", "piece"]
    ranks = rank_rows(sequences.drop("ids"), sort_keys, "rank").rows.select(
        "piece", "rank"
    )
    return sequences.join(ranks, "piece").select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        (col("rank") - 1).alias("sequence_id"),
        lit(0).cast("long").alias("offset"),
        bit_count(col("length") - 1).alias("bucket"),
        "ids",
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write packed sequences to a new Parquet table partitioned by bucket, so a loader can read a single length."""
    sequences.sortWithinPartitions("bucket", "sequence_id").write.partitionBy(
        "bucket"
    ).parquet(path)
