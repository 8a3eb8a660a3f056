"""Test the query plans used for large corpora by forcing them on small synthetic datasets."""

from contextlib import contextmanager

import pytest
from pyspark.sql.functions import col

from prepcast.llm import findings
from prepcast.llm.chunk_encoding import encode_documents
from prepcast.llm.findings import join_findings, prefilter_texts
from prepcast.llm.near_dedup import find_near_duplicates
from prepcast.llm.passage_dedup import remove_repeated_passages
from prepcast.llm.quality_rules import keep_good_documents
from prepcast.llm.queries import WORD_TOKENIZER
from prepcast.llm.tokens import resolve_tokenizer_path
from prepcast.operators import lookups
from tests.llm.corpus import documents, replace_words, reference_token_ids, random_text
from tests.support import get_executed_plan

# Small enough that the filter built from the findings of the corpus below has many false positives.
CROWDED_BITS = 64

CLEAN_DOCS = {doc_id: random_text(60, doc_id) for doc_id in range(100, 300)}
SHARED_PASSAGE = random_text(55, "passage")
UNIQUE_TEXTS = {doc_id: random_text(60, doc_id) for doc_id in range(30)}
ROWS = [
    *CLEAN_DOCS.items(),
    *((doc_id, f"{SHARED_PASSAGE}\n{text}") for doc_id, text in UNIQUE_TEXTS.items()),
]


@contextmanager
def nothing_is_small(filter_bits):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(lookups, "BROADCAST_LIMIT_BYTES", 0)
        patch.setattr(findings, "BROADCAST_LIMIT_BYTES", 0)
        patch.setattr(findings, "FILTER_LIMIT_BITS", filter_bits)
        yield


def make_doc_ids_df(spark, end, step=1):
    return spark.range(-end, end, step).toDF("doc_id")


def test_prefilter_keeps_all_matches_with_few_false_positives_and_no_shuffle(spark):
    with nothing_is_small(findings.FILTER_LIMIT_BITS):
        candidates_df, unmatched_df = prefilter_texts(
            make_doc_ids_df(spark, 50_000),
            make_doc_ids_df(spark, 50_000, 10),
            ["doc_id"],
        )
    assert unmatched_df.filter(col("doc_id") % 10 == 0).isEmpty()
    assert 10_000 <= candidates_df.count() == 100_000 - unmatched_df.count() < 11_000
    assert "hashpartitioning" not in get_executed_plan(
        candidates_df
    ) + get_executed_plan(unmatched_df)


@pytest.mark.parametrize("filter_bits", [1, CROWDED_BITS])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_with_undersized_filter_matches_plain_join(spark, how, filter_bits):
    texts_df = (
        make_doc_ids_df(spark, 150)
        .union(make_doc_ids_df(spark, 20))
        .withColumn("text", col("doc_id").cast("string"))
    )
    findings_df = make_doc_ids_df(spark, 150, 10).withColumn(
        "finding", col("doc_id") * 2
    )
    with nothing_is_small(filter_bits):
        joined_df = join_findings(texts_df, findings_df, ["doc_id"], how)
        expected_df = texts_df.join(findings_df, ["doc_id"], how)
    assert joined_df.dtypes == expected_df.dtypes and sorted(
        joined_df.collect()
    ) == sorted(expected_df.collect())


@pytest.mark.parametrize(
    ("operator", "first_text"),
    [(keep_good_documents, UNIQUE_TEXTS[0]), (remove_repeated_passages, dict(ROWS)[0])],
    ids=["boilerplate", "passages"],
)
def test_removes_shared_text_and_leaves_false_positives_unchanged(
    spark, operator, first_text
):
    with nothing_is_small(CROWDED_BITS):
        cleaned_rows = (
            operator(documents(spark, ROWS)).select("doc_id", "text").collect()
        )
    assert sorted(cleaned_rows) == sorted(
        (CLEAN_DOCS | UNIQUE_TEXTS | {0: first_text}).items()
    )


def test_encodes_false_positives_with_no_shared_chunks(spark):
    with nothing_is_small(CROWDED_BITS):
        rows = encode_documents(
            documents(spark, ROWS),
            resolve_tokenizer_path(WORD_TOKENIZER),
            mean_chunk_bytes=64,
        ).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (doc_id, reference_token_ids(WORD_TOKENIZER, text)) for doc_id, text in ROWS
    )
    assert all(
        row.reused_bytes > len(SHARED_PASSAGE) / 2
        for row in rows
        if row.doc_id in UNIQUE_TEXTS
    )


def test_clusters_near_duplicates_and_leaves_false_positives_as_singletons(spark):
    near_duplicates = {
        doc_id: replace_words(random_text(200, "copied"), [5 * doc_id], doc_id)
        for doc_id in range(30)
    }
    with nothing_is_small(CROWDED_BITS):
        rows = find_near_duplicates(
            documents(spark, (CLEAN_DOCS | near_duplicates).items())
        ).collect()
    assert sorted(row[:2] for row in rows) == [
        *((doc_id, 0) for doc_id in near_duplicates),
        *zip(CLEAN_DOCS, CLEAN_DOCS),
    ]
