"""Passage-level deduplication of a corpus using a sparse suffix array.

A word is removed if and only if it falls in a window of ``min_words`` words that has already occurred, either in a
document with a smaller id or earlier in the same document. The first occurrence of a passage is therefore kept.
Words must match exactly, but the whitespace between them may differ.

Only anchors are counted across the whole corpus. Only suffixes with a repeated anchor are shuffled, along with their
context, into buckets of bounded size that are sorted within a task. Hot anchors are salted across several slices,
and the first occurrences of each window are then deduplicated across slices by hash.

Null, empty and short texts are unchanged. Long texts are searched without truncation. Duplicate rows count as a
single occurrence, so they get the same result. Rows with a null id are dropped, and empty input returns an empty
result.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from prepcast.errors import InputError
from prepcast.llm.documents import TEXT_KEY, select_keyed_texts, restore_rows, pack_row
from prepcast.llm.findings import join_findings, prefilter_texts
from prepcast.llm.ragged import RaggedArray, iter_text_blocks
from prepcast.llm.suffixes import match_suffixes, select_anchors
from prepcast.llm.words import hash_words, word_bounds
from prepcast.operators.lookups import LookupTable
from prepcast.operators.ordering import first_per_key
from prepcast.sources.scratch import materialize, stored_step

MIN_WORDS = 50
SUFFIXES_PER_SLICE = 1024

_SLICES_PER_BUCKET = 4
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_CUT_RESULT_TYPE = pa.struct(
    [
        ("text", pa.string()),
        ("spans", pa.list_(_SPAN_TYPE)),
        ("removed", pa.int64()),
        ("left", pa.int64()),
    ]
)


def _find_repeated_anchors(
    texts: DataFrame, min_words: int, slice_size: int
) -> tuple[DataFrame, int]:
    """Return each document's repeated anchors with their slice counts, and the total suffix count at those anchors."""

    def extract_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, data in iter_text_blocks(batches):
            words = hash_words(data)
            anchors = select_anchors(words, min_words)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(words.row_of(anchors.starts)),
                    "key": anchors.keys,
                }
            )

    anchors = materialize(
        texts.select("doc_id", "text").mapInArrow(
            extract_anchors, "doc_id long, key long"
        )
    )
    repeated_anchors = materialize(
        anchors.groupBy("key").count().filter(col("count") > 1)
    )
    anchor_struct = struct(
        "key", ceil(col("count") / slice_size).cast("int").alias("slices")
    )
    anchors_by_doc = (
        LookupTable(repeated_anchors, ["key"], "count")
        .attach(anchors, salt_by=["doc_id"], how="inner")
        .groupBy("doc_id")
        .agg(collect_set(anchor_struct).alias("found"))
        .select(
            "doc_id",
            col("found.key").alias("keys"),
            col("found.slices").alias("slices"),
        )
    )
    return (
        materialize(anchors_by_doc),
        repeated_anchors.agg(F.sum("count")).first()[0] or 0,
    )


def _extract_suffixes(
    texts: DataFrame, anchors_by_doc: DataFrame, min_words: int
) -> DataFrame:
    """Return one row per suffix at a repeated anchor, with the text from word ``start`` to ``end`` as ``context``.

    The context is null if it already occurred in the same document, which happens at every word of a periodic text.
    """

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, data in iter_text_blocks(batches):
            words, (word_starts, word_ends) = hash_words(data), word_bounds(data)
            repeated_keys, key_indices = np.unique(
                block["keys"].flatten().to_numpy(), return_index=True
            )
            anchors = select_anchors(words, min_words)
            is_repeated = np.isin(anchors.keys, repeated_keys)
            keys, positions, starts, ends = (column[is_repeated] for column in anchors)
            rows, seen, contexts = words.row_of(starts), set(), []
            for row, low, high in zip(
                rows.tolist(),
                word_starts[starts].tolist(),
                word_ends[ends - 1].tolist(),
            ):
                context = data.values[low:high].tobytes()
                contexts.append(None if (row, context) in seen else context)
                seen.add((row, context))
            yield pa.record_batch(
                {
                    **{name: block[name].take(rows) for name in TEXT_KEY},
                    "start": starts - words.offsets[rows],
                    "end": ends - words.offsets[rows],
                    "position": positions - words.offsets[rows],
                    "key": keys,
                    "slices": block["slices"]
                    .flatten()
                    .take(key_indices[np.searchsorted(repeated_keys, keys)]),
                    "context": pa.array(contexts, pa.binary()),
                }
            )

    schema = "doc_id long, variant long, start long, end long, position long, key long, slices int, context binary"
    return (
        prefilter_texts(texts, anchors_by_doc, ["doc_id"])
        .suspects.join(anchors_by_doc, "doc_id")
        .mapInArrow(extract, schema)
    )


def _match_bucket(bucket: pa.Table, min_words: int) -> pa.Table:
    """Return a bucket's duplicate spans (null ``window``), plus each window's first occurrence for salted anchors."""

    def build_spans(
        rows: pa.Table,
        starts: np.ndarray,
        ends: np.ndarray,
        hashes: np.ndarray | None = None,
    ) -> pa.Table:
        window = (
            pa.nulls(len(rows), pa.int64()) if hashes is None else hashes.view(np.int64)
        )
        return pa.table(
            {
                **{name: rows[name] for name in TEXT_KEY},
                "start": starts,
                "end": ends,
                "window": window,
            }
        )

    known_dups = bucket.filter(bucket["context"].is_null())
    suffixes = bucket.filter(bucket["context"].is_valid())
    spans = [
        build_spans(
            known_dups, known_dups["start"].to_numpy(), known_dups["end"].to_numpy()
        )
    ]
    if len(suffixes):
        locations = np.column_stack(
            [suffixes[name].to_numpy() for name in (*TEXT_KEY, "position")]
        )
        positions = locations[:, -1]
        corpus_ranks = np.unique(locations, axis=0, return_inverse=True)[1].ravel()
        contexts = hash_words(
            RaggedArray.from_arrow(suffixes["context"].combine_chunks())
        )
        matches = match_suffixes(
            contexts, positions - suffixes["start"].to_numpy(), corpus_ranks, min_words
        )
        keys = suffixes.select(TEXT_KEY)

        # Every window of a suffix contains its anchor, so the duplicate windows merge into a single span.
        rows = np.flatnonzero(matches.is_repeat.any(axis=1))
        min_offsets = matches.is_repeat[rows].argmax(axis=1)
        max_offsets = min_words - 1 - matches.is_repeat[rows, ::-1].argmax(axis=1)
        spans.append(
            build_spans(
                keys.take(rows),
                positions[rows] - max_offsets,
                positions[rows] - min_offsets + min_words,
            )
        )

        rows, left_offsets = np.nonzero(
            matches.is_first & (suffixes["slices"].to_numpy() > 1)[:, None]
        )
        starts = positions[rows] - left_offsets
        spans.append(
            build_spans(
                keys.take(rows),
                starts,
                starts + min_words,
                matches.hashes[rows, left_offsets],
            )
        )
    return pa.concat_tables(spans)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans and return the sorted ``starts`` and ``ends`` for each text."""
    preceding_rows = (
        Window.partitionBy(*TEXT_KEY)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = col("reach").isNull() | (col("start") > col("reach"))
    starts, ends = (
        sort_array(collect_list(when(is_new_span, col(name))))
        for name in ("start", "reach")
    )
    return (
        spans.withColumn("reach", F.max("end").over(preceding_rows))
        .groupBy(*TEXT_KEY)
        .agg(starts.alias("starts"), array_append(ends, F.max("end")).alias("ends"))
    )


@stored_step
def _find_repeated_spans(
    texts: DataFrame, min_words: int, slice_size: int
) -> DataFrame:
    """Return the ``starts`` and ``ends`` of the word spans to remove from each text with duplicate passages."""
    anchors_by_doc, n_suffixes = _find_repeated_anchors(texts, min_words, slice_size)
    salt = pmod(xxhash64("doc_id", "position"), col("slices"))
    bucket = pmod(
        xxhash64("key", salt),
        lit(n_suffixes // (_SLICES_PER_BUCKET * SUFFIXES_PER_SLICE) + 1),
    )
    matches = materialize(
        _extract_suffixes(texts, anchors_by_doc, min_words)
        .withColumns({"bucket": bucket, "slice": salt})
        .groupBy("bucket", "slice")
        .applyInArrow(
            lambda rows: _match_bucket(rows, min_words),
            "doc_id long, variant long, start long, end long, window long",
        )
    )
    candidates = matches.filter(col("window").isNotNull())
    location_cols = [*TEXT_KEY, "start"]
    cross_slice_dups = candidates.join(
        first_per_key(candidates, ["window"], location_cols), location_cols, "left_anti"
    )
    return _merge_spans(
        matches.filter(col("window").isNull()).unionByName(cross_slice_dups)
    )


def cut_spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> dict:
    """Remove word spans and their trailing whitespace from a text. Spans must be sorted and disjoint."""
    word_starts, _ = word_bounds(
        RaggedArray(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    )
    byte_offsets = np.append(word_starts, len(text))
    segments = (
        text[low:high]
        for low, high in zip(
            [0, *byte_offsets[ends]], [*byte_offsets[starts], len(text)]
        )
    )
    n_removed = int((ends - starts).sum())
    return {
        "text": b"".join(segments).decode(errors="replace"),
        "spans": list(zip(starts.tolist(), ends.tolist())),
        "removed": n_removed,
        "left": len(word_starts) - n_removed,
    }


def _cut_texts(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    results = [None] * len(texts)
    for row in np.flatnonzero(texts.is_valid()):
        results[row] = cut_spans(
            texts[row].as_py(),
            starts[row].values.to_numpy(),
            ends[row].values.to_numpy(),
        )
    return pa.array(results, _CUT_RESULT_TYPE)


def _with_cuts(
    docs: DataFrame, min_words: int, slice_size: int, *extra_cols: Column
) -> DataFrame:
    """Add a ``cut`` struct column, null for unchanged texts. Only affected texts are sent to the Python UDF."""
    if min_words < 1:
        raise InputError(f"min_words must be positive, not {min_words}")
    spans = _find_repeated_spans(select_keyed_texts(docs), min_words, slice_size)
    return_schema = "text string, spans array<struct<start: long, end: long>>, removed long, left long"
    # Mark as nondeterministic to prevent filter pushdown on the result, which would evaluate the UDF twice.
    cut_udf = arrow_udf(_cut_texts, return_schema).asNondeterministic()
    affected_text = when(col("starts").isNotNull(), col("text").cast("binary"))
    joined = join_findings(
        select_keyed_texts(docs, *extra_cols),
        spans,
        TEXT_KEY,
        "left",
        16 * size("starts"),
    )
    return joined.withColumn("cut", cut_udf(affected_text, "starts", "ends"))


def find_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, slice_size: int = SUFFIXES_PER_SLICE
) -> DataFrame:
    """Return the removed ``spans``, ``n_removed_words`` and the remaining ``text`` for each row.

    Spans are zero-based word ranges from ``start`` (inclusive) to ``end`` (exclusive). ``slice_size`` is the number of
    suffixes per anchor that a task sorts together and does not affect the result. See the module docstring for edge
    cases.
    """
    return _with_cuts(docs, min_words, slice_size).select(
        "doc_id",
        coalesce("cut.removed", lit(0)).alias("n_removed_words"),
        coalesce("cut.spans", array()).alias("spans"),
        coalesce("cut.text", "text").alias("text"),
    )


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove duplicate passages, preserving all columns. Documents whose words are all removed are dropped."""
    deduped = _with_cuts(docs, min_words, SUFFIXES_PER_SLICE, pack_row())
    return restore_rows(
        deduped.filter(col("cut.left").isNull() | (col("cut.left") > 0)),
        col("cut.text"),
    )
