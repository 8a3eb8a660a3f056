import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, when

from prepcast.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    resolve_heavy_hitters,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, lower_ascii
from tests.support import get_executed_plan, collect_rows

ROWS = [
    *EDGE_CASE_ROWS,
    *((100 + n, "Hot Text" if n % 2 else "hot text") for n in range(300)),
    *((1000 + n, f"pair {n // 2}") for n in range(600)),
    (2000, "É"),
    (2001, "é"),
    (2002, "hot text "),
]


def group_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        if doc_id is not None:
            groups[hashlib.sha256(lower_ascii(text).encode()).hexdigest()].append(
                doc_id
            )
    return groups


@pytest.mark.parametrize("counters", [4, 64, 10_000])
def test_duplicate_groups_are_exact_for_any_sketch_size(spark, counters):
    expected = Counter(
        (doc_id, max(ids), len(ids), rank == 0, digest)
        for digest, ids in group_duplicates(ROWS).items()
        for rank, doc_id in enumerate(sorted(ids, reverse=True))
    )
    result_df = find_exact_duplicates(documents(spark, ROWS), counters)
    assert Counter(map(tuple, result_df.collect())) == expected
    assert "Python" not in get_executed_plan(
        result_df
    ) and "Arrow" not in get_executed_plan(result_df)


def test_detects_heavy_hitter_despite_repeated_sketch_overflow(spark):
    digest = (
        when(col("id") % 10 == 0, "hot")
        .otherwise(col("id").cast("string"))
        .alias("text_sha256")
    )
    digests_df = spark.range(0, 30_000, 1, 5).select(
        col("id").alias("doc_id"), col("id").alias("row_id"), digest
    )
    heavy_hitters = collect_rows(resolve_heavy_hitters(digests_df, 64))
    assert heavy_hitters == [
        {
            "text_sha256": "hot",
            "keep_id": 29_990,
            "keep_row": 29_990,
            "group_size": 3000,
        }
    ]


def test_keeps_one_unchanged_row_per_group(spark):
    docs_df = documents(spark, ROWS)
    deduplicated_rows = drop_exact_duplicates(docs_df, counters=64).collect()
    assert sorted(row.doc_id for row in deduplicated_rows) == sorted(
        map(max, group_duplicates(ROWS).values())
    )
    assert set(deduplicated_rows) <= set(docs_df.collect())


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0
