import hashlib
from functools import cache
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from prepcast.llm import chunk_encoding
from prepcast.llm.chunk_encoding import decode_documents, encode_documents
from prepcast.llm.chunks import find_chunk_boundaries, reencode_chunk_boundaries
from prepcast.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, encoding_round_trip
from prepcast.llm.ragged import RaggedArray
from prepcast.llm.tokens import Encoder, resolve_tokenizer_path
from prepcast.sources.tables import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    as_bytes,
    documents,
    library,
    reference_token_ids,
    random_text,
    read_document_rows,
)
from tests.support import collect_rows

# Substrings whose tokenization depends on the surrounding text.
TEXT_PIECES = [
    *" \n\t\r'seé\u0301\u00a0\u2003\u3000\x1c\x85\x00Σİ1!.日😀",
    "  ",
    "the",
    "ing",
    "<|endof",
    "text|>",
]
FRAGMENTS = st.lists(st.sampled_from(TEXT_PIECES), max_size=10).map("".join)

parametrize_tokenizers = pytest.mark.parametrize(
    "name", [WORD_TOKENIZER, BYTE_TOKENIZER]
)
hypothesis_settings = settings(max_examples=300, deadline=None, database=None)


@cache
def forgetful_encoder(name):
    return Encoder(library(name), cache_bits=5)


def encode_and_repair_chunks(encoder, chunked_texts):
    texts = as_bytes(map("".join, chunked_texts))
    boundaries = np.unique(
        [
            0,
            *accumulate(
                len(chunk.encode()) for chunks in chunked_texts for chunk in chunks
            ),
        ]
    )
    return [
        ids.tolist()
        for ids in reencode_chunk_boundaries(
            encoder,
            texts,
            boundaries,
            encoder.encode(RaggedArray(texts.values, boundaries)),
        )
    ]


@parametrize_tokenizers
@hypothesis_settings
@given(st.lists(FRAGMENTS, max_size=6))
def test_encoder_matches_reference_when_cache_overflows(name, texts):
    actual = forgetful_encoder(name).encode(as_bytes(texts))
    assert [ids.tolist() for ids in actual] == [
        reference_token_ids(name, text) for text in texts
    ]


@parametrize_tokenizers
@hypothesis_settings
@given(st.lists(st.lists(FRAGMENTS, max_size=5), max_size=4))
def test_reencoding_matches_reference_for_arbitrary_chunk_boundaries(
    name, chunked_texts
):
    expected = [reference_token_ids(name, "".join(chunks)) for chunks in chunked_texts]
    assert encode_and_repair_chunks(forgetful_encoder(name), chunked_texts) == expected


@hypothesis_settings
@given(
    st.lists(
        st.lists(st.sampled_from(["of ", "a ", "o", "f", " "]), max_size=14).map(
            "".join
        ),
        max_size=4,
    )
)
def test_reencoding_window_expands_when_tokens_span_words(chunks):
    merges = [
        ("o", "f"),
        ("of", " "),
        ("of ", "of "),
        ("of ", "a"),
        ("of of ", "of of "),
        ("a", " "),
        ("a ", "a "),
    ]
    vocabulary = {
        token: token_id
        for token_id, token in enumerate([*"ofa ", *map("".join, merges)])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, merges))
    assert encode_and_repair_chunks(Encoder(tokenizer, cache_bits=5), [chunks]) == [
        tokenizer.encode("".join(chunks)).ids
    ]


def test_chunk_boundaries_are_independent_of_passage_offset():
    passage = random_text(3000, "passage")
    chunks = []
    for text in (passage, f"{random_text(37, 1)} {passage} {random_text(11, 2)}"):
        data = as_bytes([random_text(9, text), text])
        chunks.append(
            {
                chunk.tobytes().decode()
                for chunk in RaggedArray(data.values, find_chunk_boundaries(data, 256))
            }
        )
    assert len(chunks[0]) > 40 and len(chunks[0] - chunks[1]) <= 4


@parametrize_tokenizers
def test_round_trip_matches_reference_on_edge_cases_and_shared_text(
    spark, name, monkeypatch
):
    monkeypatch.setattr(chunk_encoding, "USES_PER_SLICE", 8)
    shared = " ".join([random_text(150, "shared"), dict(EDGE_CASE_ROWS)[6]] * 2)
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (100 + n, f"{random_text(n, n)}{shared}{random_text(n % 3, -n)}")
            for n in range(30)
        ),
        (100, shared),
    ]
    encoded_df = encode_documents(
        documents(spark, rows),
        resolve_tokenizer_path(name),
        decode=True,
        mean_chunk_bytes=64,
    )
    actual = collect_rows(encoded_df)
    expected = sorted(
        (doc_id, reference_token_ids(name, text))
        for doc_id, text in rows
        if doc_id is not None
    )
    assert sorted((row["doc_id"], row["ids"]) for row in actual) == expected
    assert all(
        row["decoded"] == library(name).decode(row["ids"], skip_special_tokens=False)
        for row in actual
    )
    assert all(
        (row["reused_bytes"] > len(shared) / 2) == (100 <= row["doc_id"] < 130)
        for row in actual
    )


def test_decoding_restores_text_and_skips_null_and_unknown_ids(spark):
    text, (letter_id,) = dict(EDGE_CASE_ROWS)[6], reference_token_ids(
        BYTE_TOKENIZER, "a"
    )
    rows = [
        (1, reference_token_ids(BYTE_TOKENIZER, text)),
        (2, None),
        (3, [None, -1, 10**6, letter_id]),
    ]
    decoded_df = decode_documents(
        create_small_df(spark, rows, "doc_id long, ids array<int>"),
        resolve_tokenizer_path(BYTE_TOKENIZER),
    )
    assert dict(decoded_df.collect()) == {1: text, 2: "", 3: "a"}


def test_round_trip_query_digests_match_reference(spark, small_dir):
    def compute_digests(ids):
        texts = " ".join(map(str, ids)), library(WORD_TOKENIZER).decode(
            ids, skip_special_tokens=False
        )
        return len(ids), *(hashlib.sha256(text.encode()).hexdigest() for text in texts)

    expected = [
        (doc_id, *compute_digests(reference_token_ids(WORD_TOKENIZER, text)))
        for doc_id, text in read_document_rows(small_dir)
    ]
    assert sorted(
        row[:4] for row in encoding_round_trip(spark, small_dir).collect()
    ) == sorted(expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        encode_documents(
            documents(spark, []), resolve_tokenizer_path(WORD_TOKENIZER)
        ).collect()
        == []
    )
