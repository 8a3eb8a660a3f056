import zlib
from itertools import accumulate, chain

import numpy as np
import pytest

from prepcast.errors import InputError
from prepcast.llm.perfect_hash import PerfectHash
from prepcast.llm.queries import BYTE_TOKENIZER, stored_tokens
from prepcast.llm.token_store import TokenStore, write_token_store
from prepcast.llm.tokens import TOKEN_ID_DTYPE, resolve_tokenizer_path
from prepcast.sources.folders import Folder
from prepcast.sources.tables import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    random_text,
    read_document_rows,
)

ROWS = [*EDGE_CASE_ROWS, *((100 + 7 * n, random_text(n % 30, n)) for n in range(200))]


def expected_rows(rows):
    """Return (doc_id, start, length, token ids) for each document, sorted by doc_id."""
    texts = dict(
        sorted(
            ((doc_id, text or "") for doc_id, text in rows if doc_id is not None),
            reverse=True,
        )
    )
    ids = {
        doc_id: [*reference_token_ids(BYTE_TOKENIZER, texts[doc_id]), 2]
        for doc_id in sorted(texts)
    }
    return list(
        zip(
            ids,
            accumulate(map(len, ids.values()), initial=0),
            map(len, ids.values()),
            ids.values(),
        )
    )


def collect_token_rows(df):
    return sorted(
        (*row[:3], np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist())
        for row in df.collect()
    )


@pytest.fixture(scope="module")
def path(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("stores") / "mön store"
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_token_store(
        documents(session, ROWS),
        Folder.at(session, path),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        2,
        50,
    )
    return path


@pytest.mark.parametrize("size", [1, 2, 64, 20_000])
def test_perfect_hash_is_minimal_and_collision_free(size):
    keys = np.arange(size, dtype=np.uint64) << 20
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert 64 * sum(perfect_hash.level_cells) < 4 * size + 256


def test_shards_contain_raw_token_ids_in_key_order(path):
    shards = sorted((path / "shards").iterdir())
    assert len(shards) > 1 and len(list((path / "index").iterdir())) > 1
    stored_ids = np.concatenate([np.fromfile(shard, "<u2") for shard in shards])
    assert stored_ids.tolist() == list(
        chain.from_iterable(ids for *_, ids in expected_rows(ROWS))
    )


def test_read_all_returns_every_indexed_document(spark, path):
    assert collect_token_rows(
        TokenStore.open(Folder.at(spark, path)).read_all(spark)
    ) == expected_rows(ROWS)


def test_lookups_return_known_keys_and_skip_unknown_keys(spark, path):
    store = TokenStore.open(Folder.at(spark, path))
    assert all(
        store.get(doc_id).tolist() == ids for doc_id, *_, ids in expected_rows(ROWS)
    )
    assert all(store.get(doc_id) is None for doc_id in range(-500, 0))
    keys_df = create_small_df(
        spark, [(107,), (107,), (None,), (108,), (1,), (1493,)], "doc_id long"
    )
    rows_by_id = {row[0]: row for row in expected_rows(ROWS)}
    assert collect_token_rows(store.fetch(keys_df)) == [
        rows_by_id[1],
        rows_by_id[107],
        rows_by_id[107],
        rows_by_id[1493],
    ]


def test_large_eos_id_widens_dtype_and_truncated_shard_raises(spark, folder, tmp_path):
    store = write_token_store(
        documents(spark, [(1, "a")]),
        folder / "wide",
        resolve_tokenizer_path(BYTE_TOKENIZER),
        70_000,
    )
    assert store.get(1).tolist() == [*reference_token_ids(BYTE_TOKENIZER, "a"), 70_000]
    next((tmp_path / "wide" / "shards").iterdir()).write_bytes(b"1234")
    with pytest.raises(InputError, match="cut short"):
        store.get(1)


def test_empty_store_can_be_read_but_not_overwritten(spark, folder):
    args = (
        documents(spark, []),
        folder / "empty",
        resolve_tokenizer_path(BYTE_TOKENIZER),
        2,
    )
    store = write_token_store(*args)
    assert store.get(1) is None and store.read_all(spark).collect() == []
    with pytest.raises(InputError, match="exists"):
        write_token_store(*args)


def test_stored_tokens_query_checksums_match_reference(spark, small_dir):
    expected = [
        (*row[:3], zlib.crc32(np.array(row[3], TOKEN_ID_DTYPE)))
        for row in expected_rows(read_document_rows(small_dir))
    ]
    assert sorted(map(tuple, stored_tokens(spark, small_dir).collect())) == expected
