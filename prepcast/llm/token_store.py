"""Token ids in raw binary shards, with a minimal perfect hash index for constant-time document lookup.

Directory layout::

    shards/00000000.ids    raw little-endian token ids; shards and documents in ascending doc_id order
    index/00000000.mph     one hash partition of the keys: level sizes, hash function, one slot per document
    documents/             a Parquet table listing the documents
    manifest.json          the token id dtype and the size of each file; writing it commits the store

Tasks access the files through ``pyarrow.fs``, so the store may be on a shared disk, HDFS, S3 or GCS. Files are
written to a temporary path and then moved, and task retries are idempotent, so writes tolerate executor loss.
"""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from itertools import chain
from typing import Self
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftrightunsigned, xxhash64
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from prepcast.errors import InputError
from prepcast.llm.documents import select_texts
from prepcast.llm.perfect_hash import CELL_DTYPE, NO_SLOT, PerfectHash
from prepcast.llm.ragged import (
    BLOCK_BYTES,
    RaggedArray,
    lengths_to_offsets,
    slices_by_size,
    iter_text_blocks,
)
from prepcast.llm.tokens import TOKEN_ID_DTYPE, broadcast_encoder
from prepcast.llm.words import mix64
from prepcast.operators.ordering import first_per_key
from prepcast.sources.folders import Folder, PathLike
from prepcast.sources.journal import MANIFEST

# A document's location: shard, token offset within the shard, token count, and global token offset.
_LOCATION_FIELDS = ("shard", "offset", "n_tokens", "start")
# The fingerprint is a bijective hash of the key, so lookups have no false positives.
_SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), *((name, "<i8") for name in _LOCATION_FIELDS)]
)
_HEADER_DTYPE = np.dtype(("<i4", 64))
_SPARK_HASH_SEED = 42


@dataclass(frozen=True)
class _FileRecordArray:
    """A file-backed array that reads only the byte range spanning the requested indices."""

    file: pa.NativeFile
    position: int
    dtype: np.dtype

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        low, high = (
            (int(indices.min()), int(indices.max()) + 1) if len(indices) else (0, 0)
        )
        data = self.file.read_at(
            (high - low) * self.dtype.itemsize,
            self.position + low * self.dtype.itemsize,
        )
        return np.frombuffer(data, self.dtype)[indices - low]


def _index_partition_id(doc_id: Column, n_partitions: int) -> Column:
    return shiftrightunsigned(xxhash64(doc_id), 1) % n_partitions


@dataclass(frozen=True)
class TokenStore:
    uri: str
    id_type: str
    shard_tokens: list[int] = field(default_factory=list)
    part_keys: list[int] = field(default_factory=list)

    @classmethod
    def open(cls, folder: Folder) -> Self:
        return cls(_qualified_uri(folder), **folder.read_json(MANIFEST))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if it is not stored. Uses a few small reads and no Spark job."""
        key_hash = xxh64_intdigest(
            doc_id.to_bytes(8, "little", signed=True), _SPARK_HASH_SEED
        )
        locations = self._locate(
            (key_hash >> 1) % len(self.part_keys), np.array([doc_id], np.int64)
        )
        return self._read(locations).values if len(locations) else None

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Look up each ``doc_id`` of ``keys`` in the index and read its token ids, skipping null and unknown keys.

        Returns ``doc_id``, ``start`` (the global token offset), ``n_tokens``, and the ``ids`` as
        little-endian unsigned 32-bit integers.
        """

        def lookup_locations(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for partition_id, rows in _split_sorted_batches(batches, "part"):
                yield self._locate(partition_id, rows["doc_id"].to_numpy())

        def read_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, locations in _split_sorted_batches(batches, "shard"):
                for row_slice in slices_by_size(
                    locations["n_tokens"].to_numpy(), BLOCK_BYTES
                ):
                    ids = self._read(locations[row_slice]).to_binary(TOKEN_ID_DTYPE)
                    yield locations[row_slice].select(
                        ["doc_id", "start", "n_tokens"]
                    ).append_column("ids", ids)

        doc_id = col("doc_id").cast("long")
        return (
            keys.filter(doc_id.isNotNull())
            .select(
                doc_id, _index_partition_id(doc_id, len(self.part_keys)).alias("part")
            )
            .repartition("part")
            .sortWithinPartitions("part")
            .mapInArrow(
                lookup_locations,
                "doc_id long, shard long, offset long, n_tokens long, start long",
            )
            .repartition("shard")
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(
                read_tokens, "doc_id long, start long, n_tokens long, ids binary"
            )
        )

    def read_all(self, spark: SparkSession) -> DataFrame:
        """Read every stored document, with the same schema as ``fetch``."""
        return self.fetch(spark.read.parquet(f"{unquote(self.uri)}/documents"))

    def _locate(self, partition_id: int, doc_ids: np.ndarray) -> pa.RecordBatch:
        """Look up document locations in one index partition, skipping unknown ids."""
        records, candidate_ids = np.zeros(0, _SLOT_DTYPE), doc_ids[:0]
        if self.part_keys[partition_id]:
            with self._open(f"index/{partition_id:08d}.mph") as file:
                level_sizes = np.trim_zeros(
                    np.frombuffer(
                        file.read_at(_HEADER_DTYPE.itemsize, 0), _HEADER_DTYPE.base
                    )
                ).tolist()
                perfect_hash = PerfectHash(
                    level_sizes,
                    _FileRecordArray(file, _HEADER_DTYPE.itemsize, CELL_DTYPE),
                )
                slots = perfect_hash.slots(doc_ids.view(np.uint64))
                slot_table = _FileRecordArray(
                    file,
                    _HEADER_DTYPE.itemsize + sum(level_sizes) * CELL_DTYPE.itemsize,
                    _SLOT_DTYPE,
                )
                records, candidate_ids = (
                    slot_table[slots[slots != NO_SLOT]],
                    doc_ids[slots != NO_SLOT],
                )
        is_match = records["fingerprint"] == mix64(candidate_ids.view(np.uint64))
        return pa.record_batch(
            {
                "doc_id": candidate_ids[is_match],
                **{name: records[name][is_match] for name in _LOCATION_FIELDS},
            }
        )

    def _read(self, locations: pa.RecordBatch) -> RaggedArray:
        """Read the token ids at the given locations in one shard, coalescing reads of adjacent documents."""
        itemsize = np.dtype(self.id_type).itemsize
        starts = locations["offset"].to_numpy()
        lengths = locations["n_tokens"].to_numpy()
        range_start_rows = np.flatnonzero(
            np.append(True, starts[1:] != (starts + lengths)[:-1])
        )
        read_ranges = zip(
            starts[range_start_rows].tolist(),
            np.add.reduceat(lengths, range_start_rows).tolist(),
        )
        with self._open(f"shards/{locations['shard'][0].as_py():08d}.ids") as file:
            data = b"".join(
                file.read_at(length * itemsize, start * itemsize)
                for start, length in read_ranges
            )
        if len(data) != lengths.sum() * itemsize:
            raise InputError(
                f"shard {locations['shard'][0]} of {self.uri} is cut short"
            )
        return RaggedArray(
            np.frombuffer(data, self.id_type), lengths_to_offsets(lengths)
        )

    def _open(self, name: str) -> pa.NativeFile:
        fs, root = FileSystem.from_uri(self.uri)
        return fs.open_input_file(f"{root}/{name}")


def _split_sorted_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split each batch into one slice per value of ``column``. Batches must be sorted by that column."""
    for batch in batches:
        for value, start, count in zip(
            *np.unique(batch[column].to_numpy(), return_index=True, return_counts=True)
        ):
            yield int(value), batch.slice(start, count)


def _qualified_uri(folder: Folder) -> str:
    fs, path = folder.hadoop()
    return fs.makeQualified(path).toUri().toASCIIString()


@contextmanager
def _open_atomic_output(uri: str, folder: str, name: str) -> Iterator[pa.NativeFile]:
    fs, root = FileSystem.from_uri(uri)
    fs.create_dir(f"{root}/{folder}")
    temp_path = f"{root}/{folder}/.{name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as file:
        yield file
    fs.move(temp_path, f"{root}/{folder}/{name}")


def _write_shards(
    docs: DataFrame, store: TokenStore, tokenizer_path: PathLike, end_id: int
) -> DataFrame:
    """Write one shard per ``doc_id`` range partition and return each document's location."""
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def write_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = iter_text_blocks(batches)
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        if (first_block := next(blocks, None)) is None:
            return
        with _open_atomic_output(store.uri, "shards", f"{shard:08d}.ids") as file:
            for block, texts in chain([first_block], blocks):
                ids = get_encoder().encode(texts).ended_with(end_id)
                file.write(ids.values.astype(store.id_type).tobytes())
                locations = {
                    "shard": np.full(len(ids), shard),
                    "offset": tokens_written + ids.offsets[:-1],
                }
                yield pa.record_batch(
                    {"doc_id": block["doc_id"], **locations, "n_tokens": ids.lengths}
                )
                tokens_written += len(ids.values)

    deduplicated = first_per_key(
        select_texts(docs).repartitionByRange("doc_id"), ["doc_id"], ["text"]
    )
    schema = "doc_id long, shard long, offset long, n_tokens long"
    return deduplicated.sortWithinPartitions("doc_id").mapInArrow(write_shard, schema)


def _write_index_partition(store: TokenStore, locations: pa.Table) -> pa.Table:
    partition_id = locations["part"][0].as_py()
    keys = locations["doc_id"].to_numpy().view(np.uint64)
    shard, offset, n_tokens = (
        locations[name].to_numpy() for name in ("shard", "offset", "n_tokens")
    )
    start = lengths_to_offsets(np.array(store.shard_tokens))[shard] + offset
    perfect_hash = PerfectHash.build(keys)
    header = np.zeros(_HEADER_DTYPE.shape, _HEADER_DTYPE.base)
    header[: len(perfect_hash.level_cells)] = perfect_hash.level_cells
    slots = np.empty(len(keys), _SLOT_DTYPE)
    slots[perfect_hash.slots(keys)] = np.rec.fromarrays(
        [mix64(keys), shard, offset, n_tokens, start], dtype=_SLOT_DTYPE
    )
    with _open_atomic_output(store.uri, "index", f"{partition_id:08d}.mph") as file:
        file.write(header.tobytes() + perfect_hash.cells.tobytes() + slots.tobytes())
    return pa.table({"part": [partition_id], "keys": [len(keys)]})


def write_token_store(
    docs: DataFrame,
    folder: Folder,
    tokenizer_path: PathLike,
    end_id: int,
    keys_per_partition: int = 2**15,
) -> TokenStore:
    """Tokenize every text, append ``end_id``, and write the token ids to ``folder``, which must not exist yet.

    Token ids take two bytes if the vocabulary allows it, otherwise four. ``keys_per_partition`` is the average number
    of documents per index file, and therefore the number of keys a task hashes at a time.

    A null or empty text is stored as just ``end_id``. Rows are deduplicated by ``doc_id``, keeping the first in text
    order. Rows with a null id are dropped, other columns are ignored, and an empty input gives an empty store.
    """
    if folder.exists():
        raise InputError(f"{folder.path} exists already")
    max_token_id = max(
        end_id, *Tokenizer.from_file(str(tokenizer_path)).get_vocab().values()
    )
    store = TokenStore(_qualified_uri(folder), "<u2" if max_token_id < 2**16 else "<u4")
    locations = (folder / "documents").write_table(
        _write_shards(docs, store, tokenizer_path, end_id)
    )

    shard_stats = (
        locations.groupBy("shard")
        .agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("documents"))
        .collect()
    )
    token_counts = {row.shard: row.tokens for row in shard_stats}
    store = replace(
        store,
        shard_tokens=[
            token_counts.get(shard, 0)
            for shard in range(max(token_counts, default=-1) + 1)
        ],
    )
    n_partitions = sum(row.documents for row in shard_stats) // keys_per_partition + 1
    by_partition = locations.withColumn(
        "part", _index_partition_id(col("doc_id"), n_partitions)
    ).groupBy("part")
    key_counts = dict(
        by_partition.applyInArrow(
            lambda rows: _write_index_partition(store, rows), "part long, keys long"
        ).collect()
    )

    sizes = {
        "shard_tokens": store.shard_tokens,
        "part_keys": [
            key_counts.get(partition_id, 0) for partition_id in range(n_partitions)
        ],
    }
    folder.write_json(MANIFEST, {"id_type": store.id_type, **sizes})
    return TokenStore.open(folder)
