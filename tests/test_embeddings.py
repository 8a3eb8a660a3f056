"""Tests for item embeddings and similarity search."""

import random

import numpy as np
import pytest

from prepcast.errors import InputError
from prepcast.models import embeddings
from prepcast.models.embeddings import learn_item_vectors, similar_items
from prepcast.operators import lookups
from prepcast.operators.splits import only
from prepcast.plans.inputs import load_split_history
from prepcast.plans.items import item_embeddings
from prepcast.sources.tables import create_small_df
from tests.support import collect_column_by_key, collect_rows


def test_every_item_has_unit_norm_embedding(spark, odd_dir, plain):
    vectors = collect_column_by_key(item_embeddings(spark, odd_dir), "item", "vector")
    assert vectors.keys() == {item for order in plain.orders for item in order["items"]}
    assert np.linalg.norm(list(vectors.values()), axis=1) == pytest.approx(1)


def test_item_in_every_basket_does_not_distort_nearest_neighbors(spark):
    rng = random.Random(1)
    menus = [
        [f"{cuisine} {dish}" for dish in range(8)]
        for cuisine in ("thai", "greek", "polish")
    ]
    baskets = [(["cola", *rng.sample(rng.choice(menus), 2)], 600.0) for _ in range(600)]
    vectors_df = learn_item_vectors(
        create_small_df(spark, baskets, "items ARRAY<STRING>, prep_time_seconds DOUBLE")
    )
    assert {
        row["item"] for row in collect_rows(similar_items(vectors_df, "greek 0", top=7))
    } == set(menus[1][1:])
    with pytest.raises(InputError, match="no vector"):
        similar_items(vectors_df, "pizza")


def test_cooccurring_items_in_test_split_are_more_similar_than_random_pairs(
    spark, medium_dir
):
    orders_df = load_split_history(spark, medium_dir)
    vectors = collect_column_by_key(
        learn_item_vectors(only(orders_df, "train")), "item", "vector"
    )
    in_vocab_baskets = (
        sorted(vectors.keys() & row["items"])
        for row in collect_rows(only(orders_df, "test").orderBy("order_id"))
    )
    rng = random.Random(1)
    pairs = [rng.sample(basket, 2) for basket in in_vocab_baskets if len(basket) > 1]
    cooccurring_similarities = [np.dot(vectors[a], vectors[b]) for a, b in pairs]
    random_similarities = [
        np.dot(vectors[a], vectors[rng.choice(pairs)[1]]) for a, _ in pairs
    ]
    assert np.greater(cooccurring_similarities, random_similarities).mean() > 0.7


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_blockwise_iteration_matches_full_matrix_iteration(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(embeddings, "BLOCK_MEMBERS", 20)
    monkeypatch.setattr(lookups, "BROADCAST_LIMIT_BYTES", broadcast_bytes)
    rng, menu = random.Random(2), list("abcdefghij")
    baskets = [(rng.choices(menu, k=rng.randrange(5)), 600.0) for _ in range(200)]
    orders_df = create_small_df(
        spark, baskets, "items ARRAY<STRING>, prep_time_seconds DOUBLE"
    )
    initial, actual = (
        collect_column_by_key(learn_item_vectors(orders_df, 4, steps), "item", "vector")
        for steps in (0, 1)
    )
    incidence = np.array(
        [[item in items for item in menu] for items, _ in baskets if items]
    )
    weights = incidence / np.sqrt(incidence.sum(axis=0))
    sums = (
        incidence.T
        @ (weights / weights.sum(axis=1, keepdims=True))
        @ [initial[item] for item in menu]
    )
    assert np.array([actual[item] for item in menu]) == pytest.approx(
        sums / np.linalg.norm(sums, axis=1)[:, None]
    )
