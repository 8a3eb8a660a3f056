from collections import Counter

import pytest

from prepcast.llm.quality_rules import (
    QualityRules,
    evaluate_document_quality,
    keep_good_documents,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text, split_words
from tests.support import get_executed_plan, collect_rows

FOOTER = "Copyright {} by the Example Kitchen"
NOTICE = random_text(70, "notice")
RULES = QualityRules(max_line_documents=2, max_short_line_share=0.5)

ROWS = [
    (1, f"{random_text(60, 1)}\n{FOOTER.format(2023)}", "a"),
    (2, f"  {FOOTER.format(7).upper()}\t\r\n{random_text(60, 2)}\n\nYes.", "a"),
    (
        3,
        f"{random_text(30, 3)}\n{FOOTER.format(1)}\nYes.\n{FOOTER.format(1)}\n{random_text(30, 33)}",
        "a",
    ),
    (4, f"{NOTICE}\n{random_text(30, 4)}", "a"),
    (5, f"{NOTICE}\n{random_text(28, 5)}\nYes.", "a"),
    (6, NOTICE, "a"),
    (7, f"{random_text(60, 7)}\n{FOOTER.format(2023)}", "b"),
    (8, f"{random_text(60, 8)}\n{FOOTER.format(2023)}", "b"),
    *((20 + n, random_text(60, "copy"), "b") for n in range(5)),
    *((30 + n, f"Home\n{random_text(60, 30 + n)}", None) for n in range(3)),
    (32, f"Home\n{random_text(60, 32)}", None),
]


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


@pytest.fixture(scope="module")
def verdicts(spark):
    return {
        row["doc_id"]: row
        for row in collect_rows(
            evaluate_document_quality(documents(spark, ROWS), RULES)
        )
    }


def test_metrics_match_reference_on_edge_cases(spark):
    repeated_text = random_text(15, "half")
    rows = [
        *EDGE_CASE_ROWS,
        (20, "a a a"),
        (21, "a a a a"),
        (22, "x | y #\n\nx | y #\n \n \nx | y # "),
        (23, f"{repeated_text} {random_text(30, 23)} {repeated_text}"),
        (24, f"{repeated_text} {random_text(29, 24)} {repeated_text}"),
        (25, random_text(49, 25)),
        (26, random_text(50, 26)),
    ]
    result_df = evaluate_document_quality(documents(spark, rows))
    expected = Counter(
        (
            doc_id,
            *reference_quality_metrics(text),
            not reference_quality_metrics(text)[-1],
        )
        for doc_id, text in rows
        if doc_id is not None
    )
    assert Counter(row[:8] for row in result_df.collect()) == expected
    assert "Python" not in get_executed_plan(
        result_df
    ) and "Arrow" not in get_executed_plan(result_df)


def test_removes_frequent_lines_ignoring_case_whitespace_and_numbers(verdicts):
    assert verdicts[1]["text"] == random_text(60, 1)
    assert verdicts[2]["text"] == f"{random_text(60, 2)}\n\nYes."
    assert (
        verdicts[3]["n_removed_lines"],
        verdicts[3]["n_removed_words"],
        verdicts[3]["kept"],
    ) == (2, 12, True)


def test_lines_are_counted_per_host_and_once_per_distinct_text(verdicts):
    assert [verdicts[doc_id]["n_removed_lines"] for doc_id in (7, 8, 20, 24)] == [
        0,
        0,
        0,
        0,
    ]


def test_removes_short_lines_only_above_host_share_threshold(verdicts):
    assert "Yes." in verdicts[3]["text"]
    assert (verdicts[32]["text"], verdicts[32]["n_removed_words"]) == (
        random_text(60, 32),
        1,
    )


def test_rejects_documents_below_min_remaining_word_ratio(verdicts):
    assert [
        (verdicts[doc_id]["base_failed"], verdicts[doc_id]["kept"])
        for doc_id in (4, 5, 6)
    ] == [
        (False, True),
        (False, False),
        (False, False),
    ]


def test_filtering_preserves_input_columns_and_returns_cleaned_text(spark, verdicts):
    docs_df = documents(spark, ROWS)
    filtered_df = keep_good_documents(docs_df, RULES)
    rows = collect_rows(filtered_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert sorted(row["doc_id"] for row in rows) == [
        doc_id for doc_id, *_ in ROWS if doc_id not in (5, 6)
    ]
    for row in rows:
        assert (row["text"], row["n_chars"], row["kept"]) == (
            verdicts[row["doc_id"]]["text"],
            len(row["text"]),
            "mine",
        )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_document_quality(documents(spark, [])).count() == 0
