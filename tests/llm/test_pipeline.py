from collections import defaultdict

import numpy as np

import corpus_pipeline
from prepcast.llm.queries import WORD_TOKENIZER
from prepcast.llm.tokens import TOKEN_ID_DTYPE
from prepcast.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_ROWS_WITH_ID,
    documents,
    replace_words,
    reference_token_ids,
    random_text,
)


def test_each_stage_drops_expected_documents_and_preserves_clean_text(spark, tmp_path):
    duplicate = random_text(80, "copied")
    similar = random_text(200, "similar")
    passage = random_text(55, "passage")
    clean_texts = {100 + n: random_text(60, n) for n in range(12)}
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (doc_id, f"{text}\nFollow us on all our channels")
            for doc_id, text in clean_texts.items()
        ),
        (200, duplicate.replace("a", "A")),
        (201, duplicate),
        (300, similar),
        (301, replace_words(similar, [50, 150], 1)),
        (400, f"{random_text(90, 400)} {passage}"),
        (401, f"{passage} {random_text(90, 401)}"),
        (402, passage),
    ]
    docs_df = input_df = documents(spark, rows)
    remaining_ids = {doc_id for doc_id, _ in rows}
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{None, 1, 2, 3, 4, 5, 6, 8, 9}, {200}, {301}, {402}]
    ):
        docs_df, remaining_ids = (
            materialize(stage(spark, docs_df, str(tmp_path))),
            remaining_ids - dropped_ids,
        )
        assert (
            docs_df.dtypes == input_df.dtypes
            and {row.doc_id for row in docs_df.collect()} == remaining_ids
        )

    packed = defaultdict(list)
    for piece in sorted(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path)).collect()
    ):
        packed[piece.doc_id] += np.frombuffer(piece.ids, TOKEN_ID_DTYPE).tolist()
    texts = (
        dict(rows)
        | clean_texts
        | {
            401: random_text(90, 401),
            11: min(text for doc_id, text in EDGE_CASE_ROWS_WITH_ID if doc_id == 11),
        }
    )
    assert packed == {
        doc_id: [*reference_token_ids(WORD_TOKENIZER, texts[doc_id]), 1]
        for doc_id in remaining_ids
    }


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
