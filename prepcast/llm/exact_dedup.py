"""Exact deduplication that resolves heavy hitters before the shuffle to avoid skew.

A Misra-Gries sketch of the digests identifies heavy hitter candidates. An exact count verifies them and selects the
surviving row for each. The survivors are broadcast, so their duplicates are resolved map-side; all other digests
are rare enough for a regular shuffle. The sketch affects only the query plan, never the result.

Texts are duplicates if they are identical after ASCII lowercasing, and the row with the largest ``doc_id`` is kept.
Null and empty texts are treated as equal. Identical rows also count as duplicates, so exactly one row per group is
kept. Rows with a null ``doc_id`` are dropped, and empty input returns an empty result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    desc,
    first,
    inline,
    lit,
    sha2,
    spark_partition_id,
    struct,
)

from prepcast.llm.documents import lower_ascii, restore_rows, select_texts, pack_row
from prepcast.operators.ordering import first_per_key
from prepcast.sources.scratch import materialize, materialize_with_id

SKETCH_COUNTERS = 10_000

# The sketch undercounts by less than 3 / `counters` of all rows, and reports any digest twice as frequent as that.
_HEAVY_HITTER_FACTOR = 6
_MERGE_TASKS = 256


def _digest() -> Column:
    return sha2(lower_ascii(col("text")), 256).alias("text_sha256")


def _materialize_digests(docs: DataFrame) -> DataFrame:
    return materialize_with_id(select_texts(docs).select("doc_id", _digest()), "row_id")


def find_frequent_digests(digests: DataFrame, counters: int) -> DataFrame:
    """Return at most ``counters`` candidate digests, including all heavy hitters.

    Spark's ``approx_top_k`` functions maintain a mergeable Misra-Gries sketch: when it is full, all counters are
    decremented and those at zero are evicted. Each task sketches its own rows, and sketches are merged in two stages.
    """
    sketch_size = lit(counters)
    partial = digests.groupBy((spark_partition_id() % _MERGE_TASKS).alias("share")).agg(
        call_function("approx_top_k_accumulate", col("text_sha256"), sketch_size).alias(
            "summary"
        )
    )
    merged = partial.groupBy(lit(0).alias("all")).agg(
        call_function("approx_top_k_combine", col("summary"), sketch_size).alias(
            "summary"
        )
    )
    items = merged.select(
        inline(call_function("approx_top_k_estimate", col("summary"), sketch_size))
    )
    return items.select(col("item").alias("text_sha256"))


def resolve_heavy_hitters(digests: DataFrame, counters: int) -> DataFrame:
    """Return the exact group size and surviving row of each verified heavy hitter (at most ``counters`` rows)."""
    min_group_size = max(2, _HEAVY_HITTER_FACTOR * digests.count() // counters)
    survivor = struct(col("doc_id").alias("keep_id"), col("row_id").alias("keep_row"))
    return materialize(
        digests.join(
            broadcast(find_frequent_digests(digests, counters)),
            "text_sha256",
            "left_semi",
        )
        .groupBy("text_sha256")
        .agg(F.max(survivor).alias("winner"), count("*").alias("group_size"))
        .filter(col("group_size") >= min_group_size)
        .select("text_sha256", "winner.*", "group_size")
    )


def find_exact_duplicates(
    docs: DataFrame, counters: int = SKETCH_COUNTERS
) -> DataFrame:
    """Return each row's ``doc_id``, its group's ``keep_id`` and ``group_size``, a ``kept`` flag and ``text_sha256``.

    Digests that account for more than 6 / ``counters`` of the rows are not shuffled. See the module docstring for
    edge cases.
    """
    digests = _materialize_digests(docs)
    heavy_hitters = broadcast(resolve_heavy_hitters(digests, counters))
    frequent_rows = digests.join(heavy_hitters, "text_sha256")
    digest_window = (
        Window.partitionBy("text_sha256")
        .orderBy(desc("doc_id"), desc("row_id"))
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    rare_rows = digests.join(heavy_hitters, "text_sha256", "left_anti").withColumns(
        {
            "keep_id": first("doc_id").over(digest_window),
            "keep_row": first("row_id").over(digest_window),
            "group_size": count("*").over(digest_window),
        }
    )
    is_kept = col("row_id") == col("keep_row")
    return frequent_rows.unionByName(rare_rows).select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, counters: int = SKETCH_COUNTERS
) -> DataFrame:
    """Return deduplicated rows with all columns unchanged. Heavy hitter duplicates are dropped during the scan."""
    heavy_hitters = broadcast(
        resolve_heavy_hitters(_materialize_digests(docs), counters)
    )
    candidates = (
        select_texts(docs, pack_row())
        .select("doc_id", "row", _digest())
        .join(heavy_hitters, "text_sha256", "left")
        .filter(col("keep_id").isNull() | (col("keep_id") == col("doc_id")))
    )
    return restore_rows(first_per_key(candidates, ["text_sha256"], [desc("doc_id")]))
