import random

import pytest

from prepcast.llm.passage_dedup import find_repeated_passages, remove_repeated_passages
from prepcast.llm.queries import repeated_passages
from prepcast.llm.suffixes import select_anchors
from prepcast.llm.words import hash_words
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    as_bytes,
    documents,
    random_text,
    read_document_rows,
    split_words,
)
from tests.support import collect_column_by_key, collect_rows


def reference_passage_dedup(rows, min_words):
    """Remove words in previously seen windows and return (doc_id, removed positions, remaining words) per row."""
    seen, results = set(), {}
    rows = [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]
    for doc_id, text in sorted(set(rows)):
        words, removed = split_words(text), set()
        for start in range(len(words) - min_words + 1):
            window = tuple(words[start : start + min_words])
            if window in seen:
                removed.update(range(start, start + min_words))
            seen.add(window)
        results[doc_id, text] = sorted(removed), [
            word for i, word in enumerate(words) if i not in removed
        ]
    return sorted((doc_id, *results[doc_id, text]) for doc_id, text in rows)


def collect_removals(df):
    results = []
    for row in collect_rows(df):
        positions = [
            i for span in row["spans"] for i in range(span["start"], span["end"])
        ]
        assert len(positions) == row["n_removed_words"]
        results.append((row["doc_id"], positions, split_words(row["text"])))
    return sorted(results)


def test_selects_about_one_in_eighteen_suffixes_as_anchors():
    assert len(
        select_anchors(hash_words(as_bytes([random_text(36_000, 1)])), 50).keys
    ) == pytest.approx(2000, rel=0.1)


@pytest.mark.parametrize(
    ("min_words", "slice_size"), [(1, 1024), (9, 1024), (9, 40), (14, 300)]
)
def test_handles_overlapping_matches_with_two_word_vocabulary(
    spark, min_words, slice_size
):
    rng = random.Random(min_words)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(70))))
        for doc_id in rng.sample(range(99), 60)
    ]
    result_df = find_repeated_passages(documents(spark, rows), min_words, slice_size)
    assert collect_removals(result_df) == reference_passage_dedup(rows, min_words)


def test_handles_edge_cases_and_passage_split_across_slices(spark):
    passage = random_text(60, "passage")
    long_doc_words = dict(EDGE_CASE_ROWS)[7].split()
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (100 + n, f"{random_text(n % 40, n)} {passage} {random_text(n % 7, -n)}")
            for n in range(150)
        ),
        (300, " ".join(long_doc_words[-50:])),
        (301, " ".join(long_doc_words[500:549])),
    ]
    assert collect_removals(
        find_repeated_passages(documents(spark, rows), slice_size=32)
    ) == reference_passage_dedup(rows, 50)


def test_repeated_passages_query_matches_brute_force(spark, medium_dir):
    assert collect_removals(
        repeated_passages(spark, medium_dir)
    ) == reference_passage_dedup(read_document_rows(medium_dir), 50)


def test_removes_later_occurrences_and_preserves_other_text_and_columns(spark):
    passage = random_text(50, "passage")
    multiline_passage = passage.replace(" ", " \n")
    docs_df = documents(
        spark,
        [
            (1, f"{passage}  é\n"),
            (2, f"é\tb\n{multiline_passage}\n\nc  d"),
            (3, passage),
            (4, None),
            (5, ""),
        ],
    )
    cleaned_df = remove_repeated_passages(docs_df)
    rows = collect_rows(cleaned_df)
    assert cleaned_df.dtypes == docs_df.dtypes and {row["cut"] for row in rows} == {
        "mine"
    }
    assert collect_column_by_key(rows, "doc_id", "text") == {
        1: f"{passage}  é\n",
        2: "é\tb\nc  d",
        4: None,
        5: "",
    }
    assert collect_column_by_key(rows, "doc_id", "n_chars")[2] == 8


def test_empty_input_returns_no_rows(spark):
    assert find_repeated_passages(documents(spark, [])).collect() == []
