"""BPE encoding and decoding of a corpus that encodes text shared between documents only once.

Texts are split into content-defined chunks, and chunk digests are counted across the corpus. Each chunk that occurs
in multiple documents is encoded once, and its token ids are joined back to every occurrence. Each document then
encodes only the spans between its shared chunks and re-encodes the chunk boundaries. Texts without shared chunks
are encoded without a shuffle.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from prepcast.llm.chunks import find_chunk_boundaries, reencode_chunk_boundaries
from prepcast.llm.documents import TEXT_KEY, select_keyed_texts
from prepcast.llm.findings import join_findings, prefilter_texts
from prepcast.llm.ragged import (
    BLOCK_BYTES,
    RaggedArray,
    lengths_to_offsets,
    slices_by_size,
    iter_text_blocks,
)
from prepcast.llm.tokens import (
    TOKEN_ID_DTYPE,
    Encoder,
    BroadcastEncoder,
    broadcast_encoder,
)
from prepcast.operators.lookups import LookupTable
from prepcast.sources.folders import PathLike
from prepcast.sources.scratch import materialize, stored_step

MEAN_CHUNK_BYTES = 512
USES_PER_SLICE = 512


def _split_into_chunks(texts: DataFrame, mean_bytes: int) -> DataFrame:
    """Return one row per chunk with its text key, ``start`` and ``end`` byte offsets, and digest."""

    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, data in iter_text_blocks(batches):
            bounds = find_chunk_boundaries(data, mean_bytes)
            rows = data.row_of(bounds[:-1])
            yield pa.record_batch(
                {
                    **{name: block[name].take(rows) for name in TEXT_KEY},
                    "start": bounds[:-1] - data.offsets[rows],
                    "end": bounds[1:] - data.offsets[rows],
                    "digest": pa.array(
                        [
                            xxh3_128_digest(chunk)
                            for chunk in RaggedArray(data.values, bounds)
                        ],
                        pa.binary(),
                    ),
                }
            )

    return texts.mapInArrow(
        chunk_batches, "doc_id long, variant long, start long, end long, digest binary"
    )


@stored_step
def _find_shared_chunks(texts: DataFrame, mean_bytes: int) -> DataFrame:
    """Return occurrences of chunks found in multiple documents, with ``slices`` (salt count) and ``is_first``."""
    chunks = materialize(_split_into_chunks(texts, mean_bytes))
    position = struct(*TEXT_KEY, "start")
    shared = (
        chunks.groupBy("digest")
        .agg(
            F.min(position).alias("first"),
            F.max("doc_id").alias("last_doc_id"),
            count("*").alias("uses"),
        )
        .filter(col("first.doc_id") < col("last_doc_id"))
    )
    joined = LookupTable(materialize(shared), ["digest"], "uses").attach(
        chunks, salt_by=["doc_id", "start"], how="inner"
    )
    derived_columns = {
        "slices": ceil(col("uses") / USES_PER_SLICE),
        "is_first": position == col("first"),
    }
    return (
        joined.withColumns(derived_columns)
        .select(*chunks.columns, *derived_columns)
        .distinct()
    )


def _flatten_chunks(
    block: pa.RecordBatch, data: RaggedArray
) -> tuple[pa.StructArray, np.ndarray, np.ndarray]:
    """Flatten a block's ``chunks`` lists and return the entries with their start and end byte offsets in the block."""
    entries = block["chunks"].flatten()
    text_starts = np.repeat(
        data.offsets[:-1], block["chunks"].value_lengths().fill_null(0)
    )
    return (
        entries,
        text_starts + entries.field("start").to_numpy(),
        text_starts + entries.field("end").to_numpy(),
    )


def _encode_shared_chunks(
    texts: DataFrame, occurrences: DataFrame, encoder: BroadcastEncoder
) -> DataFrame:
    """Return each text's shared ``chunks`` in order with their token ids, encoding only the first occurrence of each.

    The join is salted to avoid skew: a frequent chunk's ids are replicated across several slices, and its
    occurrences are distributed among them by hash.
    """

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, data in iter_text_blocks(batches):
            entries, starts, ends = _flatten_chunks(block, data)
            ids = (
                encoder()
                .encode(RaggedArray.gather(data.values, starts, ends))
                .to_binary(TOKEN_ID_DTYPE)
            )
            yield pa.record_batch(
                {
                    "digest": entries.field("digest"),
                    "slices": entries.field("slices"),
                    "ids": ids,
                }
            )

    chunk_list = collect_list(struct("start", "end", "digest", "slices")).alias(
        "chunks"
    )
    chunks_to_encode = materialize(
        occurrences.filter("is_first").groupBy(*TEXT_KEY).agg(chunk_list)
    )
    encoded = (
        join_findings(texts, chunks_to_encode, TEXT_KEY, "inner", 64 * size("chunks"))
        .mapInArrow(encode_batches, "digest binary, slices long, ids binary")
        .select(
            "digest", explode(sequence(lit(0), col("slices") - 1)).alias("slice"), "ids"
        )
        .dropDuplicates(["digest", "slice"])
    )
    return (
        occurrences.withColumn(
            "slice", pmod(xxhash64("doc_id", "start"), col("slices"))
        )
        .join(encoded, ["digest", "slice"])
        .groupBy(*TEXT_KEY)
        .agg(sort_array(collect_list(struct("start", "end", "ids"))).alias("chunks"))
    )


def _assemble_token_ids(
    encoder: Encoder, block: pa.RecordBatch, data: RaggedArray
) -> tuple[RaggedArray, np.ndarray]:
    """Return the token ids of each text in a block and the number of its bytes covered by pre-encoded chunks."""
    entries, starts, ends = _flatten_chunks(block, data)
    reused_bytes = np.bincount(data.row_of(starts), ends - starts, len(data)).astype(
        np.int64
    )
    if not len(entries):
        return encoder.encode(data), reused_bytes
    bounds = np.unique(np.concatenate([data.offsets, starts, ends]))
    is_reused = np.isin(bounds[:-1], starts)
    reused_ids = RaggedArray.from_arrow(entries.field("ids")).view("<i4")
    new_ids = encoder.encode(
        RaggedArray.gather(data.values, bounds[:-1][~is_reused], bounds[1:][~is_reused])
    )
    sources = iter(new_ids), iter(reused_ids)
    ids = RaggedArray.from_rows(
        [next(sources[source]) for source in is_reused.tolist()]
    )
    return reencode_chunk_boundaries(encoder, data, bounds, ids), reused_bytes


def encode_documents(
    docs: DataFrame,
    tokenizer: PathLike,
    decode: bool = False,
    mean_chunk_bytes: int = MEAN_CHUNK_BYTES,
) -> DataFrame:
    """Return the token ``ids`` of each row's full text and the ``reused_bytes`` covered by shared chunks.

    No special tokens are added. With ``decode``, the ids are also decoded into a ``decoded`` column in the same pass.
    Chunk size does not affect the ids. Null and empty texts produce no tokens, and duplicate rows are preserved.
    Rows with a null ``doc_id`` are dropped, other columns are ignored, and empty input returns an empty result.
    """
    texts = select_keyed_texts(docs)
    encoder = broadcast_encoder(docs.sparkSession, tokenizer)
    occurrences = _find_shared_chunks(texts, mean_chunk_bytes)
    candidates, unmatched = prefilter_texts(
        texts, materialize(occurrences.select(*TEXT_KEY).distinct()), TEXT_KEY
    )
    with_chunks = candidates.join(
        _encode_shared_chunks(texts, occurrences, encoder), TEXT_KEY, "left"
    )

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, data in iter_text_blocks(batches):
            ids, reused_bytes = _assemble_token_ids(encoder(), block, data)
            encoded = pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "ids": ids.to_lists(),
                    "reused_bytes": reused_bytes,
                }
            )
            yield (
                encoded.append_column("decoded", encoder().decode(ids))
                if decode
                else encoded
            )

    all_texts = with_chunks.unionByName(unmatched, allowMissingColumns=True)
    return all_texts.mapInArrow(
        encode_batches,
        "doc_id long, ids array<int>, reused_bytes long" + decode * ", decoded string",
    )


def decode_documents(encoded: DataFrame, tokenizer: PathLike) -> DataFrame:
    """Return each row's ``doc_id`` and decoded ``text``, keeping special tokens. Null and unknown ids are skipped."""
    encoder = broadcast_encoder(encoded.sparkSession, tokenizer)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["ids"].value_lengths().fill_null(0).to_numpy()
            for rows in slices_by_size(lengths, BLOCK_BYTES):
                ids = RaggedArray(
                    batch["ids"][rows].flatten().to_numpy(),
                    lengths_to_offsets(lengths[rows]),
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][rows], "text": encoder().decode(ids)}
                )

    ids = array_compact(col("ids").cast("array<int>")).alias("ids")
    return encoded.select(col("doc_id").cast("long"), ids).mapInArrow(
        decode_batches, "doc_id long, text string"
    )
