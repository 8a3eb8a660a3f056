import random
import zlib
from collections import Counter
from math import isfinite, log10

import numpy as np
import pytest

from prepcast.llm import gru
from prepcast.llm.gru import END, GruNetwork
from prepcast.llm.language_model import (
    LanguageModel,
    LanguageModelSettings,
    fit_language_model,
)
from prepcast.llm.queries import language_model_scores
from prepcast.llm.ragged import RaggedArray
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_ROWS_WITH_ID,
    documents,
    lower_ascii,
    read_document_rows,
    split_words,
)
from tests.support import collect_column_by_key, collect_rows

SMALL_MODEL_SETTINGS = LanguageModelSettings(
    side=3, hidden=8, broadcast_words=10, averaged_after=(0.5,)
)


def tokenize(text):
    return [*split_words(lower_ascii(text)), None]


def reference_base_scores(train_rows, rows):
    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    total = counts.total() + 0.5 * (len(counts) + 1)
    doc_token_counts = [
        (doc_id, [counts[token] for token in tokenize(text)]) for doc_id, text in rows
    ]
    return sorted(
        (i, len(cs), sum(map(bool, cs)), sum(log10((c + 0.5) / total) for c in cs))
        for i, cs in doc_token_counts
    )


def assert_base_scores(actual, expected):
    actual = sorted(
        (row["doc_id"], row["n_tokens"], row["n_known"], row["base_score"])
        for row in actual
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-10, abs=1e-9
    )


@pytest.fixture
def network():
    return GruNetwork(
        3, 4, np.random.default_rng(0).normal(0, 0.7, GruNetwork(3, 4).weights.shape)
    )


def reference_log_likelihood(network, ids):
    """Compute the log-likelihood one token at a time using the standard GRU equations."""
    state = np.zeros(network.hidden)
    prev_token = END
    total = 0.0
    for token in ids:
        input_proj = np.split(
            network.from_input @ network.embeddings[prev_token] + network.bias[:, 0], 3
        )
        hidden_proj = np.split(network.from_state @ state, 3)
        update, reset = (
            1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate])) for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        prev_token = token
        for layer, target in zip(
            (network.to_class, network.to_member[token // 3]), divmod(token, 3)
        ):
            exp_logits = np.exp(layer @ np.append(state, 1))
            total += np.log(exp_logits[target] / exp_logits.sum())
    return total


def test_scoring_carries_hidden_state_across_windows(network, monkeypatch):
    monkeypatch.setattr(gru, "_SCORED_AT_ONCE", 7)
    sequences = [
        np.append(np.random.default_rng(n).integers(1, 9, n), END)
        for n in (5, 0, 60, 5, 23)
    ]
    expected = [reference_log_likelihood(network, ids) for ids in sequences]
    assert network.log_likelihoods(RaggedArray.from_rows(sequences)) == pytest.approx(
        expected
    )


def test_gradient_matches_finite_differences(network):
    sequences = [[4, 8, END], [1, 4, END], [7, 7, 2, 3, 5, END]]
    targets = np.array([sequences[0] + sequences[1], sequences[2]]).T
    gradient, _ = network.gradient(
        np.roll(targets, 1, axis=0), targets, np.zeros((4, 2))
    )

    def loss(delta):
        return (
            -sum(
                reference_log_likelihood(GruNetwork(3, 4, network.weights + delta), ids)
                for ids in sequences
            )
            / targets.size
        )

    expected = [
        (loss(delta) - loss(-delta)) / 2e-6 for delta in 1e-6 * np.eye(len(gradient))
    ]
    assert gradient == pytest.approx(expected, abs=1e-7)


def test_saved_model_captures_word_order_unlike_unigram_baseline(spark, folder):
    rng = random.Random(0)
    # The last word of each phrase is determined by the first, two tokens earlier.
    texts = [
        " ".join(rng.choices(["hot and soup", "cold and salad"], k=30))
        for _ in range(400)
    ]
    fit_language_model(
        documents(spark, enumerate(texts)), SMALL_MODEL_SETTINGS
    ).save_to(folder)
    model = LanguageModel.load_from(folder)
    test_rows = [
        (0, "hot and soup cold and salad " * 15),
        (1, "hot and salad cold and soup " * 15),
    ]
    correct, swapped = sorted(
        collect_rows(model.score(documents(spark, test_rows))),
        key=lambda row: row["doc_id"],
    )
    assert correct["base_score"] == pytest.approx(swapped["base_score"])
    assert (
        correct["score"] > correct["base_score"] / 3
        and swapped["score"] < correct["score"] - 20
    )


def test_rare_word_probability_is_proportional_to_smoothed_count(spark):
    rare_counts = {"r": 4, "s": 3, "t": 3, "u": 2, "v": 1, "unseen": 0}
    text = " ".join([*"abcdefg" * 9, *Counter(rare_counts).elements()])
    model = fit_language_model(documents(spark, [(1, text)]), SMALL_MODEL_SETTINGS)
    scores = collect_column_by_key(
        model.score(documents(spark, enumerate(rare_counts))), "doc_id", "score"
    )
    rare_token_prob = np.exp(
        model.network.log_likelihoods(RaggedArray.from_rows([np.array([END + 1, END])]))
    )[0]
    conditional_probs = [
        10 ** scores[doc_id] / rare_token_prob for doc_id in range(len(rare_counts))
    ]
    assert conditional_probs == pytest.approx(
        [(count + 0.5) / 16 for count in rare_counts.values()], rel=1e-4
    )


@pytest.mark.parametrize("training", [EDGE_CASE_ROWS[::2], []])
def test_edge_case_base_scores_match_reference_with_or_without_training_data(
    spark, training
):
    model = fit_language_model(documents(spark, training), SMALL_MODEL_SETTINGS)
    actual = collect_rows(model.score(documents(spark, EDGE_CASE_ROWS)))
    assert_base_scores(actual, reference_base_scores(training, EDGE_CASE_ROWS_WITH_ID))
    assert all(isfinite(row["score"]) and row["score"] < 0 for row in actual)
    assert model.score(documents(spark, [])).collect() == []


def test_network_outperforms_unigram_baseline_on_held_out_documents(spark, medium_dir):
    rows = read_document_rows(medium_dir)
    actual = collect_rows(language_model_scores(spark, medium_dir))
    train_rows = [
        (doc_id, text)
        for doc_id, text in rows
        if zlib.crc32(str(doc_id).encode()) % 5 != 1
    ]
    assert_base_scores(actual, reference_base_scores(train_rows, rows))
    assert {row["doc_id"] for row in actual if not row["held_out"]} == dict(
        train_rows
    ).keys()
    assert {row["train_tokens"] for row in actual} == {
        sum(len(tokenize(text)) for _, text in train_rows)
    }
    score, base_score = (
        sum(row[name] for row in actual if row["held_out"])
        for name in ("score", "base_score")
    )
    assert score > 0.96 * base_score
