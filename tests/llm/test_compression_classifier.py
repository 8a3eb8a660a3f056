import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from prepcast.llm.compression_classifier import (
    CompressionSettings,
    fit_compression_classifier,
    fit_platt_scaling,
)
from prepcast.llm.queries import quality_scores
from prepcast.sources.tables import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_ROWS_WITH_ID,
    documents,
    random_text,
)
from tests.support import collect_column_by_key, collect_rows

# Documents with even ids are synthetic spam.
ROWS = [
    (
        n,
        random_text(40, n).replace(
            " ", " and then the " if n % 2 else "!!! BUY NOW $$$ "
        ),
    )
    for n in range(100, 160)
]
LABELS = [(doc_id, doc_id % 2) for doc_id, _ in ROWS]


def fit(spark, rows, labels, **settings):
    labels = create_small_df(spark, labels, "doc_id long, quality int")
    return fit_compression_classifier(
        documents(spark, rows), labels, CompressionSettings(**settings)
    )


def test_held_out_documents_are_ranked_and_calibrated(spark, medium_dir):
    labels = collect_column_by_key(
        pq.read_table(f"{medium_dir}/labels.parquet").to_pylist(), "doc_id", "quality"
    )
    rows = collect_rows(quality_scores(spark, medium_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in rows
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in rows
    )
    held_out = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    scores, y_true = np.array(
        [(row["score"], labels[row["doc_id"]]) for row in held_out]
    ).T
    assert (scores[y_true == 1][:, None] > scores[y_true == 0]).mean() > 0.9
    assert np.mean((scores - y_true) ** 2) < 0.6 * y_true.var()


def test_platt_scaling_uses_class_priors_instead_of_sample_proportions():
    rng = np.random.default_rng(0)
    slope, intercept = fit_platt_scaling(
        [rng.normal(-1, 1, 20_000), rng.normal(1, 1, 20_000)], [1000, 9000]
    )
    assert (slope, intercept) == pytest.approx((2, np.log(9)), abs=0.08)


def test_ignores_invalid_and_duplicate_labels(spark):
    noisy_labels = [(None, 1), (4, None), (5, 7), (7, 0), (7, 1), (999, 0), *LABELS[:9]]
    assert fit(spark, ROWS + EDGE_CASE_ROWS + ROWS[:3], LABELS + noisy_labels) == fit(
        spark, ROWS[::-1], LABELS
    )


def test_classifier_save_load_round_trip(spark, folder):
    classifier = fit(spark, ROWS, LABELS)
    classifier.save_to(folder / "saved")
    assert type(classifier).load_from(folder / "saved") == classifier


def test_edge_case_scores_depend_only_on_text(spark):
    test_rows = [(20, "first and then the second"), (21, "first!!! BUY NOW $$$ second")]
    scored = sorted(
        fit(spark, ROWS, LABELS)
        .score(documents(spark, EDGE_CASE_ROWS + test_rows))
        .collect()
    )
    scores = {row.doc_id: row.score for row in scored}
    assert [row.doc_id for row in scored] == sorted(
        doc_id for doc_id, _ in EDGE_CASE_ROWS_WITH_ID + test_rows
    )
    assert all(0 <= row.score <= 1 for row in scored)
    assert scores[1] == scores[2] and scores[20] > 0.7 and scores[21] < 0.3


def test_sample_respects_row_and_byte_limits(spark):
    assert fit(spark, ROWS, LABELS, sample_rows=3).good_dictionary.count(b"\n") == 1
    assert (
        0 < len(fit(spark, ROWS, LABELS, sample_bytes=16_000).good_dictionary) < 12_000
    )


@pytest.mark.parametrize(
    ("labels", "share"),
    [([], 0.5), ([(1, 1), (2, 1), (7, 1)], 0.8), ([(1, 1), (4, 0)], 0.5)],
)
def test_falls_back_to_class_prior_with_too_few_examples(spark, labels, share):
    classifier = fit(spark, EDGE_CASE_ROWS if labels else [], labels)
    assert [
        row.score for row in classifier.score(documents(spark, ROWS[:2])).collect()
    ] == pytest.approx([share] * 2)
    assert classifier.score(documents(spark, [])).collect() == []
