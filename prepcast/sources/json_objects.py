"""Split JSON files of any size and layout into top-level objects, using multiple tasks per file.

A task that starts mid-file does not know its nesting depth or whether it is inside a string. The first pass therefore
records each block's quote count and its depth change for both cases. Running totals over these few rows give each
block's initial parser state, and a second pass splits the block after each brace that closes a top-level object.
Objects contained in a single block may be parsed in that pass; the rest are returned as text for Spark to parse.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from prepcast.sources.scratch import materialize, materialize_with_id

BLOCK_BYTES = 2**21

_CLOSING_BRACE = b"}"
_CODEC = "zstd"

# Parses raw JSON objects, returning one value per object, or null for those it skips.
Reader = Callable[[list[bytes]], pa.Array]


def _scan_braces(block: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Return brace offsets, depth deltas, whether each follows an odd number of quotes, and the total quote count."""
    data = np.frombuffer(block.replace(b"\\\\", b"  ").replace(b'\\"', b"  "), np.uint8)
    quotes = np.flatnonzero(data == ord('"'))
    braces = np.flatnonzero((data == ord("{")) | (data == ord("}")))
    return (
        braces,
        np.where(data[braces] == ord("{"), 1, -1),
        np.searchsorted(quotes, braces) % 2 == 1,
        len(quotes),
    )


def _join_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate ``}``-delimited fragments into blocks that never cross an input split boundary."""
    for batch_index, batch in enumerate(filter(len, batches)):
        file_indices = batch["file_name"].dictionary_encode().indices
        sizes = pc.binary_length(batch["value"]).to_numpy()
        block_keys = np.column_stack(
            [file_indices, batch["split"], np.cumsum(sizes + 1) // BLOCK_BYTES]
        )
        starts = np.flatnonzero(np.diff(block_keys, axis=0, prepend=-1).any(axis=1))
        fragments = batch["value"].to_numpy(zero_copy_only=False)
        blocks = [
            _CLOSING_BRACE.join(fragments[start:end]) + _CLOSING_BRACE
            for start, end in pairwise([*starts, len(batch)])
        ]
        block_stats = [
            (n_quotes, deltas[~odd_quotes].sum(), deltas[odd_quotes].sum())
            for _, deltas, odd_quotes, n_quotes in map(_scan_braces, blocks)
        ]
        yield pa.record_batch(
            {
                **{
                    name: batch[name].take(starts)
                    for name in ("file_name", "file_size", "split")
                },
                "place": (batch_index << 32) + starts,
                **dict(
                    zip(
                        ("quotes", "if_outside", "if_inside"),
                        np.array(block_stats, np.int64).T,
                    )
                ),
                "size": list(map(len, blocks)),
                "block": [pa.compress(block, _CODEC, asbytes=True) for block in blocks],
            }
        )


def _parse_complete_objects(read: Reader, segments: list[bytes]) -> dict:
    """Parse all but the first and last segment. A parsed object's text keeps only its braces and at most one newline."""
    starts = [segment.find(b"{") for segment in segments[1:-1]]
    values = read([segment[start:] for segment, start in zip(segments[1:], starts)])
    texts = segments.copy()
    for index in np.flatnonzero(values.is_valid()).tolist():
        segment, start = segments[index + 1], starts[index]
        texts[index + 1] = segment[:start] + (
            b"{}" if segment.find(b"\n", start) < 0 else b"{\n}"
        )
    null_padding = pa.nulls(1, values.type)
    return {
        "text": pa.array(texts, pa.binary()),
        "value": pa.concat_arrays([null_padding, values, null_padding])[
            : len(segments)
        ],
    }


def _split_blocks(
    read: Reader, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each block after every top-level object, keeping the remainder as a final segment."""
    for batch in batches:
        for row in batch.to_pylist():
            block = pa.decompress(row["block"], row["size"], _CODEC, asbytes=True)[
                : row["bytes_left"]
            ]
            braces, deltas, odd_quotes, _ = _scan_braces(block)
            braces, deltas = (
                array[odd_quotes == row["in_string"]] for array in (braces, deltas)
            )
            ends = braces[(deltas < 0) & (row["depth"] + np.cumsum(deltas) == 0)] + 1
            segments = [
                block[start:end] for start, end in pairwise([0, *ends, len(block)])
            ]
            segment_keys = {
                "id": np.full(len(segments), row["id"]),
                "piece": np.arange(len(segments)),
            }
            yield pa.record_batch(
                segment_keys | _parse_complete_objects(read, segments)
            )


def _before(amount: Column | str) -> Column:
    """Sum ``amount`` over the file's preceding blocks. The window holds only about one row per 2 MiB of input."""
    preceding_window = (
        Window.partitionBy("file_name")
        .orderBy("split", "place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(amount).over(preceding_window), lit(0))


def split_objects(
    fragments_df: DataFrame, read: Reader, value_type: pa.DataType
) -> DataFrame:
    """Split files read as ``}``-delimited text into one row per top-level object, numbered by ``record_no``.

    Each ``text`` runs from the end of the previous object to the end of its own. A file's last row, flagged
    ``is_rest``, holds the trailing text. A file with unbalanced quotes or braces has only that row, with a null
    ``text``. Objects that ``read`` parsed into ``value`` appear as empty objects in ``text``.
    """
    metadata = col("_metadata")
    input_df = fragments_df.select(
        metadata.file_path.alias("file_name"),
        metadata.file_size.alias("file_size"),
        metadata.file_block_start.alias("split"),
        col("value").cast("binary"),
    )
    schema = "file_name string, file_size long, split long, place long, quotes long, if_outside long, if_inside long"
    blocks_df = materialize_with_id(
        input_df.mapInArrow(_join_blocks, f"{schema}, size long, block binary")
    )

    file_window = Window.partitionBy("file_name")
    depth_delta = col("step")
    # The text reader does not report whether a file ended with a brace, so its last block may have one extra byte.
    is_complete = F.sum("size").over(file_window) >= col("file_size")
    extra_brace = F.sum("size").over(file_window) - col("file_size")
    is_balanced = (F.sum("quotes").over(file_window) % 2 == 0) & (
        F.sum(depth_delta).over(file_window) + extra_brace == 0
    )
    states_df = materialize(
        blocks_df.drop("block")
        .withColumn("in_string", _before("quotes") % 2 == 1)
        .withColumn(
            "step",
            when(col("in_string"), col("if_inside")).otherwise(col("if_outside")),
        )
        .withColumns(
            {
                "depth": _before(depth_delta),
                "bytes_left": col("file_size") - _before("size"),
            }
        )
        .withColumn("is_sound", is_complete & is_balanced)
    )
    valid_blocks_df = blocks_df.select("id", "block").join(
        states_df.where("is_sound"), "id"
    )
    segment_schema = f"id long, piece long, text binary, value {from_arrow_type(value_type).simpleString()}"
    segments_df = materialize(
        valid_blocks_df.mapInArrow(partial(_split_blocks, read), segment_schema)
    )

    counts_df = states_df.join(
        segments_df.groupBy("id").agg(F.max("piece").alias("ends")), "id"
    ).withColumns(
        {"earlier": _before("ends"), "total": F.sum("ends").over(file_window)}
    )
    record_no = col("earlier") + col("piece") + 1
    numbered_df = segments_df.join(materialize(counts_df), "id").withColumns(
        {"record_no": record_no, "is_rest": record_no > col("total")}
    )
    keys = ["file_name", "record_no", "is_rest"]
    is_within_block = (col("piece") > 0) & (col("piece") < col("ends"))
    sorted_segments = sort_array(
        collect_list(struct("split", "place", col("text").cast("string").alias("text")))
    )
    malformed_df = (
        states_df.where(~col("is_sound"))
        .select("file_name", lit(1), lit(True), lit(None))
        .distinct()
    )
    reassembled_df = (
        numbered_df.where(~is_within_block)
        .groupBy(*keys)
        .agg(concat_ws("", sorted_segments["text"]))
    )
    within_block_df = numbered_df.where(is_within_block).select(
        *keys, col("text").cast("string"), "value"
    )
    return within_block_df.union(
        reassembled_df.union(malformed_df).withColumn("value", lit(None))
    )
