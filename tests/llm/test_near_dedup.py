import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from prepcast.llm import near_dedup
from prepcast.llm.alignment import can_align
from prepcast.llm.components import connected_components
from prepcast.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from prepcast.llm.order_minhash import OrderMinHash, label_occurrences
from prepcast.llm.queries import near_duplicates
from prepcast.sources.tables import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    as_bytes,
    documents,
    replace_words,
    lower_ascii,
    random_text,
    read_document_rows,
    split_words,
)
from tests.support import collect_column_by_key

MINHASH = OrderMinHash()


def longest_common_subsequence(first, second):
    lengths = np.zeros(len(second) + 1, int)
    for is_match in np.equal.outer(first, second):
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + is_match)
        )
    return lengths[-1]


def reference_connected_components(ids, edges):
    components = {node: {node} for node in ids}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}


def reference_similar_pairs(rows):
    """Yield similar doc_id pairs by fully aligning every pair, skipping those with too few shared shingles."""
    doc_words = [split_words(lower_ascii(text)) for _, text in rows]
    shingles = [
        [hash(tuple(words[i : i + 5])) for i in range(max(len(words) - 4, 1))]
        for words in doc_words
    ]
    shingle_sets = list(map(set, shingles))
    for a, b in combinations(range(len(rows)), 2):
        total = len(shingles[a]) + len(shingles[b])
        max_matches = len(shingles[a]) - len(shingle_sets[a] - shingle_sets[b])
        if (
            9 * max_matches >= 4 * total
            and 9 * longest_common_subsequence(shingles[a], shingles[b]) >= 4 * total
        ):
            yield rows[a][0], rows[b][0]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2), max_size=14),
    st.lists(st.integers(0, 2), max_size=14),
    st.integers(0, 15),
)
def test_banded_alignment_matches_full_alignment(first, second, matches):
    assert can_align(first, second, matches) == (
        longest_common_subsequence(first, second) >= matches
    )


def test_repeated_shingles_are_labelled_by_occurrence():
    first, second = (
        label_occurrences(np.array(shingles, np.uint64))
        for shingles in ([7, 8, 7, 7], [8, 7, 7])
    )
    assert len(set(first)) == 4 and list(second) == [first[1], first[0], first[2]]


def test_sketches_are_sensitive_to_paragraph_order():
    paragraphs = [random_text(200, seed) for seed in range(12)]
    text = " ".join(paragraphs)
    shingles = MINHASH.shingles(
        as_bytes(
            [
                text,
                replace_words(text, range(0, 2400, 200), 1),
                " ".join(reversed(paragraphs)),
            ]
        )
    )
    original, edited, reordered = map(MINHASH.sketch, shingles)
    assert (original == edited).mean() > 0.6 and (original == reordered).mean() < 0.1
    assert MINHASH.are_similar(shingles[0], shingles[1]) and not MINHASH.are_similar(
        shingles[0], shingles[2]
    )


def test_sketches_collide_for_pairs_at_similarity_threshold():
    for seed in range(200):
        text = random_text(94, seed)
        original, similar, dissimilar = MINHASH.shingles(
            as_bytes(
                [
                    text,
                    replace_words(text, [9, 30], 1),
                    replace_words(text, [0, 9, 30], 1),
                ]
            )
        )
        assert not MINHASH.are_similar(original, dissimilar)
        assert (
            MINHASH.are_similar(original, similar)
            and (MINHASH.sketch(original) == MINHASH.sketch(similar)).any()
        )


def test_connected_components_of_shuffled_path_star_and_random_graph(spark):
    rng = random.Random(1)
    path = rng.sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((199, leaf) for leaf in range(100, 199)),
        (500, 500),
    ]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    expected = {
        node: root
        for node, root in reference_connected_components(range(501), edges).items()
        if node != root
    }
    result_df = connected_components(create_small_df(spark, edges, "a long, b long"))
    assert collect_column_by_key(result_df, "doc_id", "class_id") == expected


def test_clusters_match_brute_force_in_large_and_mixed_buckets(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "TILE_SHINGLES", 4000)
    rng = random.Random(2)
    base = random_text(100, "base")
    passage = random_text(110, "passage")
    borderline = random_text(94, "edge")
    texts = [
        replace_words(base, rng.sample(range(100), rng.choice([1, 2, 2, 2, 3])), n)
        for n in range(330)
    ]
    texts += [f"{passage} {random_text(rng.randint(11, 30), n)}" for n in range(120)]
    texts += [replace_words(text, [120], "twin") for text in texts[-20:]]
    texts += [texts[5].upper(), texts[6].replace(" ", "\n"), *[texts[7]] * 30]
    texts += [
        borderline,
        replace_words(borderline, [10, 30], 1),
        replace_words(borderline, [0, 20, 40], 2),
    ]
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts))
    expected = reference_connected_components(dict(rows), reference_similar_pairs(rows))
    assert (
        collect_column_by_key(
            find_near_duplicates(documents(spark, rows)), "doc_id", "class_id"
        )
        == expected
    )
    assert 50 < len(set(expected.values())) < 400


def test_near_duplicates_query_matches_brute_force(spark, small_dir):
    rows = read_document_rows(small_dir)
    expected = reference_connected_components(dict(rows), reference_similar_pairs(rows))
    assert (
        collect_column_by_key(near_duplicates(spark, small_dir), "doc_id", "class_id")
        == expected
    )


def test_keeps_one_unchanged_row_per_cluster_on_edge_cases(spark):
    # Replacing every 40th word of the long text gives a similarity of 0.78; every 50th gives 0.82.
    variants = [
        (step, replace_words(dict(EDGE_CASE_ROWS)[7], range(0, 30_000, step), step))
        for step in (40, 50)
    ]
    docs_df = documents(spark, EDGE_CASE_ROWS + variants)
    deduplicated_rows = drop_near_duplicates(docs_df).collect()
    assert sorted(row.doc_id for row in deduplicated_rows) == sorted(
        dict(EDGE_CASE_ROWS + variants).keys() - {None, 2, 3, 5, 50}
    )
    assert set(deduplicated_rows) <= set(docs_df.collect())


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_or_single_document_input_has_no_duplicates(spark, rows):
    assert list(map(tuple, find_near_duplicates(documents(spark, rows)).collect())) == [
        (1, 1, True)
    ] * len(rows)
