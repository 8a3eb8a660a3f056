"""Tests for the operators that mitigate data skew by spreading a hot key across tasks.

AQE would coalesce these small partitions into one, so coalescing is disabled here to mimic a cluster run.
"""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, pmod, spark_partition_id, when

from prepcast.operators import lookups
from prepcast.operators.lookups import LookupTable
from prepcast.operators.ordering import (
    BLOCK_ID,
    rank_rows,
    running_totals,
    with_block_number,
)
from prepcast.operators.quantiles import Distribution
from prepcast.plans.streams_sql import MESSAGES_CTE
from prepcast.sources.schemas import PREDICTION_COL
from prepcast.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    collect_column_by_key,
    get_executed_plan,
    collect_rows,
    run_sql,
    run_queries_concurrently,
)
from tests.test_queries_against_sql import REFERENCE_SQL

CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

DEPENDENT_QUERIES = (
    "time_series_folds",
    "kitchen_encoding",
    "kitchen_stats",
    "prep_box_plots",
    "prep_outliers",
    "kitchen_rolling_prep",
    "orders_in_past_hour",
    "kitchen_load",
    "prep_by_kitchen_load",
    "item_pairs",
    "frequent_item_sets",
    "metrics_by_kitchen",
    "ab_compare",
    "baseline_backtest",
)


@pytest.fixture(scope="module", autouse=True)
def nothing_is_small(spark):
    for name, value in CLUSTER_LIKE_CONF.items():
        spark.conf.set(name, value)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(lookups, "BROADCAST_LIMIT_BYTES", 0)
        yield
    for name in CLUSTER_LIKE_CONF:
        spark.conf.unset(name)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows share one key and a third share one value."""
    key = when(col("id") % 2 == 0, "hot").otherwise((col("id") % 37).cast("string"))
    value = when(col("id") % 3 == 0, 50.0).otherwise(pmod(F.hash("id"), 10_000) / 100)
    return materialize(
        spark.range(4000).select(
            col("id").alias("order_id"), key.alias("key"), value.alias("x")
        )
    )


@pytest.fixture(scope="module")
def answers(spark, odd_dir):
    return run_queries_concurrently(
        spark, odd_dir, ["stream_score_orders", *DEPENDENT_QUERIES]
    )


def max_partition_share(df, partition_col):
    return (
        max(row["count"] for row in df.groupBy(partition_col).count().collect())
        / df.count()
    )


def test_ranks_are_global_across_blocks(skewed):
    expected = sorted(
        collect_rows(skewed), key=lambda row: (-row["x"], row["order_id"])
    )
    ranking = rank_rows(skewed, [desc("x"), "order_id"], "rank")
    assert ranking.size == 4000
    assert collect_column_by_key(ranking.rows, "rank", "order_id") == {
        i + 1: row["order_id"] for i, row in enumerate(expected)
    }


def test_running_totals_accumulate_across_blocks(skewed):
    totals_df = running_totals(
        skewed.withColumn("n", col("order_id")),
        ["order_id"],
        ["n"],
        keep=col("key") == "3",
    )
    actual = collect_column_by_key(totals_df, "order_id", "n")
    assert actual == {n: n * (n + 1) // 2 for n in range(3, 4000, 74)}


@pytest.mark.parametrize("blocks", [1, 5, 200])
def test_blocks_are_balanced_and_ordered_despite_hot_key(skewed, blocks):
    rows = collect_rows(with_block_number(skewed, ["key", "order_id"], blocks))
    block_ids = [
        row[BLOCK_ID]
        for row in sorted(rows, key=lambda row: (row["key"], row["order_id"]))
    ]
    assert block_ids == sorted(block_ids)
    assert np.bincount(block_ids) == pytest.approx([4000 / blocks] * blocks, rel=0.3)


@pytest.mark.parametrize("counted", [True, False])
def test_quantiles_are_exact(skewed, counted):
    probabilities = {
        "lowest": 0.0,
        "low": 0.25,
        "middle": 0.5,
        "high": 0.95,
        "highest": 1.0,
    }
    args = (skewed, ["key"], col("x"))
    distribution = (
        Distribution.counted(*args) if counted else Distribution.listed(*args, carry=[])
    )
    rows = collect_rows(skewed)
    actual = collect_rows(distribution.quantiles(probabilities))
    assert len(actual) == 38
    for group in actual:
        expected = np.quantile(
            [row["x"] for row in rows if row["key"] == group["key"]],
            list(probabilities.values()),
        )
        assert [group[name] for name in probabilities] == pytest.approx(
            expected, rel=1e-12
        )
    assert max_partition_share(distribution.rows, BLOCK_ID) < 0.2


def test_large_lookup_join_spreads_hot_keys_across_partitions(skewed):
    counts_df = materialize(skewed.filter(col("key") != "3").groupBy("key").count())
    joined_df = LookupTable(counts_df, ["key"], "count").attach(skewed)
    assert "SortMergeJoin" in get_executed_plan(joined_df)
    assert_same_rows(joined_df, collect_rows(skewed.join(counts_df, "key", "left")))
    assert (
        joined_df.select("key", spark_partition_id())
        .filter(col("key") == "hot")
        .distinct()
        .count()
        > 1
    )


@pytest.mark.parametrize("name", DEPENDENT_QUERIES)
def test_results_are_independent_of_partitioning(answers, odd_dir, name):
    assert_same_rows(answers[name].result(), run_sql(odd_dir, REFERENCE_SQL[name]))


def test_stream_scoring_handles_kitchen_means_too_large_to_broadcast(
    answers, odd_dir, plain
):
    expected = plain.ridge.quotes(
        run_sql(odd_dir, f"WITH {MESSAGES_CTE} SELECT * FROM placings")
    )
    assert collect_column_by_key(
        answers["stream_score_orders"].result(), "order_id", PREDICTION_COL
    ) == pytest.approx(expected)
