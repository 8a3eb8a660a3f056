import zlib

import numpy as np
import pytest

from prepcast.errors import InputError
from prepcast.llm.packing import power_of_two_lengths, pack_documents, write_buckets
from prepcast.llm.queries import WORD_TOKENIZER, packed_sequences
from prepcast.llm.tokens import TOKEN_ID_DTYPE, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_ROWS_WITH_ID,
    documents,
    reference_token_ids,
    read_document_rows,
)


def reference_pieces(rows):
    """Return (doc_id, start, length, checksum, document token count, token bytes) per piece, in sequence order."""
    pieces = []
    for doc_id, text in rows:
        ids = [*reference_token_ids(WORD_TOKENIZER, text), 1]
        start = 0
        while start < len(ids):
            length = min(2048, 1 << ((len(ids) - start).bit_length() - 1))
            token_bytes = np.array(
                ids[start : start + length], TOKEN_ID_DTYPE
            ).tobytes()
            pieces.append(
                (doc_id, start, length, zlib.crc32(token_bytes), len(ids), token_bytes)
            )
            start += length
    return sorted(pieces, key=lambda piece: (-piece[2], *piece[:2], piece[4]))


def pack_rows(spark, rows, **settings):
    return pack_documents(
        documents(spark, rows), resolve_tokenizer_path(WORD_TOKENIZER), 1, **settings
    )


def test_lengths_split_into_max_length_pieces_then_powers_of_two():
    assert [
        row.tolist() for row in power_of_two_lengths(np.array([1, 8, 7, 21]), 8)
    ] == [[1], [8], [4, 2, 1], [8, 8, 4, 1]]


def test_packs_edge_cases_into_buckets_without_padding_or_token_loss(spark, tmp_path):
    packed_df = pack_rows(spark, EDGE_CASE_ROWS)
    rows = packed_df.orderBy("sequence_id").collect()
    assert [(*row[:5], row.ids) for row in rows] == reference_pieces(
        EDGE_CASE_ROWS_WITH_ID
    )
    assert all(
        (row.sequence_id, row.offset, 2**row.bucket) == (n, 0, row.length)
        for n, row in enumerate(rows)
    )
    write_buckets(packed_df, str(tmp_path / "packed"))
    assert {
        row.length
        for row in spark.read.parquet(str(tmp_path / "packed" / "bucket=11")).collect()
    } == {2048}


def test_packed_sequences_query_matches_reference(spark, small_dir):
    rows = packed_sequences(spark, small_dir).orderBy("sequence_id").collect()
    assert [row[:5] for row in rows] == [
        piece[:5] for piece in reference_pieces(read_document_rows(small_dir))
    ]


def test_empty_input_returns_no_rows_and_max_length_must_be_power_of_two(spark):
    assert pack_rows(spark, []).collect() == []
    with pytest.raises(InputError, match="power of two"):
        pack_rows(spark, [], max_length=1000)
