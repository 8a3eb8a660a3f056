"""Tests that batched term counts and TF-IDF weights match per-order results, using synthetic item names."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import size

from prepcast.features.text import ItemTfidf, count_terms
from prepcast.functions.items import item_terms
from prepcast.sources.tables import create_small_df
from tests.support import get_executed_plan, collect_rows

WORDS = [
    "Pad",
    "thai!",
    "x",
    "é",
    "Flambé",
    "ΟΔΟΣ",
    "İç",
    "寿司",
    "a_1",
    "½²",
    "w/rice",
    "🔥hot🔥",
    "𝒜𝒷",
    "no\xa0gap",
    "\0",
    "",
]


@pytest.fixture(scope="module")
def orders(spark):
    rng = random.Random(5)
    baskets = [
        [" ".join(rng.choices(WORDS, k=3)) for _ in range(rng.randrange(4))]
        for _ in range(200)
    ]
    return create_small_df(
        spark,
        zip(map(str, range(200)), baskets),
        "order_id STRING, items ARRAY<STRING>",
    )


def test_terms_are_counted_without_explode(orders):
    term_lists = [
        row["terms"]
        for row in collect_rows(orders.select(item_terms("items").alias("terms")))
    ]
    term_freq, doc_freq = (
        Counter(term for terms in term_lists for term in container(terms))
        for container in (list, set)
    )
    assert sorted(map(tuple, count_terms(orders).collect())) == sorted(
        (term, term_freq[term], doc_freq[term]) for term in term_freq
    )
    assert "Generate" not in get_executed_plan(count_terms(orders))
    assert count_terms(orders.filter(size("items") == 0)).count() == 0


@pytest.mark.parametrize("most_items", [0, 3])
def test_tfidf_vectors_match_per_term_weights(orders, most_items):
    tfidf = ItemTfidf(max_terms=40).fit(orders)
    subset_df = orders.filter(size("items") <= most_items)
    result = {
        (order_id, tfidf.vocabulary[index]["term"]): weight
        for order_id, vector in tfidf.prepare(subset_df)
        .select("order_id", "_weights")
        .collect()
        for index, weight in zip(vector.indices, vector.values)
    }
    expected = {
        (row.order_id, row.term): row.weight
        for row in tfidf.weights(subset_df).collect()
    }
    assert result == pytest.approx(expected, rel=1e-14)
