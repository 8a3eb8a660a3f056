"""Near-duplicate clustering, using Order MinHash to find candidates and banded alignment to verify them.

Documents with the same sketch share a bucket. The result is equivalent to aligning all pairs within each bucket,
but buckets of any size are resolved with few alignments:

1. Documents with identical word sequences are deduplicated to one representative.
2. Each member is aligned with the first document in its bucket. Buckets left with a single cluster are resolved.
3. Members with too many shingles unique to their cluster cannot match another cluster and are pruned. This
   eliminates the large buckets caused by a common passage.
4. Increasingly large samples of the remaining members outside their bucket's main cluster are chosen as pivots.
   Within tiles of bounded size, pivots are aligned with members of other clusters that share enough shingles.
"""

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from prepcast.llm.components import connected_components
from prepcast.llm.documents import restore_rows, select_texts, pack_row
from prepcast.llm.findings import join_findings
from prepcast.llm.order_minhash import (
    ROUNDING_TOLERANCE,
    OrderMinHash,
    label_occurrences,
)
from prepcast.llm.ragged import RaggedArray, iter_text_blocks
from prepcast.operators.lookups import LookupTable
from prepcast.operators.ordering import first_per_key
from prepcast.sources.scratch import materialize, materialize_with_id, stored_step

# Number of shingles on each side of a tile. Short texts get a minimum weight, which also bounds the texts per tile.
TILE_SHINGLES = 2**17
_MIN_MEMBER_WEIGHT = 128

_MEMBERS_PER_SLICE = 256
_PIVOT_GROWTH = 16


def _compute_sketches(texts: DataFrame, method: OrderMinHash) -> DataFrame:
    def sketch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, data in iter_text_blocks(batches):
            shingles = method.shingles(data)
            digests = pa.array(
                [xxh3_128_digest(doc_shingles) for doc_shingles in shingles],
                pa.binary(),
            )
            keys = pa.array(
                [method.sketch(doc_shingles) for doc_shingles in shingles],
                pa.list_(pa.int64()),
            )
            yield pa.record_batch(
                {"doc_id": block["doc_id"], "digest": digests, "keys": keys}
            )

    return texts.mapInArrow(
        sketch_partition, "doc_id long, digest binary, keys array<long>"
    )


def _filter_shared_keys(rows: DataFrame, key: str) -> DataFrame:
    """Keep rows with a duplicate key, adding the group's minimum doc id (``first``) and row count (``size``)."""
    groups = rows.groupBy(key).agg(
        F.min("doc_id").alias("first"), F.count("*").alias("size")
    )
    lookup = LookupTable(materialize(groups.filter(col("size") > 1)), [key], "size")
    return materialize(lookup.attach(rows, salt_by=["doc_id"], how="inner"))


def _link_to_bucket_first(
    members: DataFrame, texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return the (``first``, ``doc_id``) pairs that align. The first document's text is replicated once per salt."""

    def align_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, member_data, first_data in iter_text_blocks(
            batches, ("text", "first_text")
        ):
            is_similar = map(
                method.are_similar,
                method.shingles(member_data),
                method.shingles(first_data),
            )
            yield block.select(["first", "doc_id"]).filter(list(is_similar))

    salt = pmod(F.hash("doc_id"), ceil(F.max("size") / _MEMBERS_PER_SLICE))
    pairs = members.groupBy("first", "doc_id").agg(salt.alias("slice"))
    first_texts = (
        pairs.select("first", "slice")
        .distinct()
        .join(texts.toDF("first", "first_text"), "first")
    )
    text_pairs = (
        pairs.join(first_texts, ["first", "slice"])
        .join(texts, "doc_id")
        .select("first", "doc_id", "first_text", "text")
    )
    return materialize(text_pairs.mapInArrow(align_pairs, "first long, doc_id long"))


def _with_class(rows: DataFrame, clusters: DataFrame) -> DataFrame:
    return rows.join(clusters, "doc_id", "left").withColumn(
        "class_id", coalesce("class_id", "doc_id")
    )


def _filter_unresolved_buckets(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """Keep the members of buckets that still contain more than one cluster.

    Adds the bucket's largest cluster by weight (``main_class``), its ``total`` weight, and the weight ``outside``
    that cluster.
    """
    members = materialize(
        _with_class(members.select("key", "first", "doc_id", "weight"), clusters)
    )
    largest = F.max(struct("weight", "class_id"))
    total = F.sum("weight")
    buckets = (
        members.groupBy("key", "class_id")
        .agg(total.alias("weight"))
        .groupBy("key")
        .agg(
            largest["class_id"].alias("main_class"),
            total.alias("total"),
            (total - largest["weight"]).alias("outside"),
        )
        .filter(col("outside") > 0)
    )
    return LookupTable(materialize(buckets), ["key"], "total").attach(
        members, salt_by=["doc_id"], how="inner"
    )


@stored_step
def _filter_match_candidates(
    members: DataFrame, texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Keep the members that share enough shingles with other clusters for a match to be possible.

    ``weight`` is the amount of tile capacity a member uses.
    """

    def extract_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, data in iter_text_blocks(batches):
            labelled = [
                label_occurrences(doc_shingles).view(np.int64)
                for doc_shingles in method.shingles(data)
            ]
            yield block.drop_columns("text").append_column(
                "shingles", pa.array(labelled, pa.list_(pa.int64()))
            )

    documents = members.select("doc_id", "class_id").distinct().join(texts, "doc_id")
    schema = "doc_id long, class_id long, shingles array<long>"
    shingled_docs = materialize_with_id(documents.mapInArrow(extract_shingles, schema))
    shingles = shingled_docs.select(
        "id", "class_id", explode("shingles").alias("shingle")
    )
    cross_cluster = (
        shingles.groupBy("shingle")
        .agg(
            (F.min("class_id") < F.max("class_id")).alias("common"),
            F.count("*").alias("n"),
        )
        .filter("common")
    )
    shared = LookupTable(
        materialize(cross_cluster.drop("common")), ["shingle"], "n"
    ).attach(shingles, salt_by=["id"], how="inner")
    candidates = (
        shingled_docs.select("id", "doc_id", size("shingles").alias("length"))
        .join(shared.groupBy("id").count(), "id")
        .filter(col("count") + ROUNDING_TOLERANCE >= method.similarity * col("length"))
    )
    weight = greatest("length", lit(_MIN_MEMBER_WEIGHT)).alias("weight")
    return (
        members.join(candidates, "doc_id").select("first", "doc_id", weight).distinct()
    )


def _link_tile(tile: pa.Table, method: OrderMinHash) -> pa.Table:
    """Return enough edges to connect every pair of clusters in the tile where a pivot aligns with a member."""
    shingles = method.shingles(RaggedArray.from_arrow(tile["text"].combine_chunks()))
    labelled = RaggedArray.from_rows(
        [label_occurrences(doc_shingles) for doc_shingles in shingles]
    )
    unique_shingles, shingle_ids = np.unique(labelled.values, return_inverse=True)
    clusters = tile["class_id"].to_numpy().copy()
    is_pivot = tile["is_pivot"].to_numpy()
    edges = []
    for pivot in np.flatnonzero(is_pivot):
        in_pivot = np.zeros(len(unique_shingles), bool)
        in_pivot[shingle_ids[labelled.offsets[pivot] : labelled.offsets[pivot + 1]]] = (
            True
        )
        min_matches = method.matches_needed(len(shingles[pivot]), labelled.lengths)
        for member in np.flatnonzero(
            ~is_pivot & (labelled.sum_by_row(in_pivot[shingle_ids]) >= min_matches)
        ):
            if clusters[member] != clusters[pivot] and method.are_similar(
                shingles[pivot], shingles[member]
            ):
                edges.append((clusters[pivot], clusters[member]))
                clusters[clusters == clusters[member]] = clusters[pivot]
    return pa.table(
        dict(zip(("one", "other"), np.array(edges, np.int64).reshape(-1, 2).T))
    )


def _link_to_pivots(
    members: DataFrame, is_pivot: Column, pivot_budget: float, method: OrderMinHash
) -> DataFrame:
    """Split each bucket's members and pivots into slices of bounded weight, and match each pair of slices as a tile."""
    n_rows, n_cols = (
        ceil(weight / TILE_SHINGLES)
        for weight in (col("total"), least("outside", lit(pivot_budget)))
    )

    def assign_tiles(
        df: DataFrame, hash_axis: tuple[str, Column], explode_axis: tuple[str, Column]
    ) -> DataFrame:
        slice_id = pmod(F.hash("doc_id"), hash_axis[1])
        all_slices = explode(sequence(lit(0), explode_axis[1] - 1))
        return df.select(
            "key",
            "class_id",
            "text",
            slice_id.alias(hash_axis[0]),
            all_slices.alias(explode_axis[0]),
        )

    member_rows = assign_tiles(members, ("row", n_rows), ("column", n_cols)).withColumn(
        "is_pivot", lit(False)
    )
    pivot_rows = assign_tiles(
        members.filter(is_pivot), ("column", n_cols), ("row", n_rows)
    ).withColumn("is_pivot", lit(True))
    tiles = member_rows.unionByName(pivot_rows).groupBy("key", "row", "column")
    return materialize(
        tiles.applyInArrow(
            lambda tile: _link_tile(tile, method), "one long, other long"
        )
    )


@stored_step
def _cluster_near_duplicates(texts: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return ``doc_id`` and ``class_id`` for every document except the first in each cluster."""
    sketches = materialize(_compute_sketches(texts, method))
    is_not_first = col("doc_id") != col("first")
    exact_dups = (
        _filter_shared_keys(sketches.select("doc_id", "digest"), "digest")
        .filter(is_not_first)
        .select("doc_id", "first")
    )
    bucket_keys = sketches.join(exact_dups, "doc_id", "left_anti").select(
        "doc_id", explode("keys").alias("key")
    )
    members = _filter_shared_keys(bucket_keys, "key")
    candidates = materialize(members.select("doc_id").distinct())
    texts = materialize(join_findings(texts, candidates, ["doc_id"], "inner"))

    clusters = connected_components(
        _link_to_bucket_first(members.filter(is_not_first), texts, method).union(
            exact_dups
        )
    )
    remaining_members = members.filter(is_not_first & (col("size") > 2)).withColumn(
        "weight", lit(1)
    )
    members = _filter_match_candidates(
        _filter_unresolved_buckets(remaining_members, clusters), texts, method
    )
    # Buckets with the same first document mostly overlap, so merge them and resolve them together.
    members = members.withColumn("key", col("first"))
    is_outside_main = col("class_id") != col("main_class")
    sample_key = pmod(xxhash64("doc_id"), lit(2**52)) / 2**52
    for pivot_budget in (
        float(TILE_SHINGLES * _PIVOT_GROWTH**step) for step in count()
    ):
        members = _filter_unresolved_buckets(members, clusters)
        is_pivot = is_outside_main & (sample_key * col("outside") < pivot_budget)
        n_pivots, n_pending = members.agg(
            count_if(is_pivot), count_if(is_outside_main & ~is_pivot)
        ).first()
        if (
            n_pivots
            and (
                edges := _link_to_pivots(
                    members.join(texts, "doc_id"), is_pivot, pivot_budget, method
                )
            ).count()
        ):
            clusters = connected_components(clusters.union(edges))
        if not n_pending:
            return clusters
        members = members.filter(~is_pivot)


def find_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return each ``doc_id`` with the minimum id in its near-duplicate cluster (``class_id``) and a ``kept`` flag.

    Null, empty and blank texts form one cluster. A text shorter than one shingle only matches texts with identical
    words. Long texts are sketched and aligned without truncation. Rows with the same id are treated as one document,
    which can match on any of their texts. Rows with a null id are dropped, other columns are ignored, and empty input
    returns an empty result.
    """
    texts = select_texts(docs)
    clustered = _with_class(
        texts.select("doc_id").distinct(), _cluster_near_duplicates(texts, method)
    )
    return clustered.withColumn("kept", col("doc_id") == col("class_id"))


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep one row per cluster, the one with the minimum id, with all columns unchanged."""
    representatives = (
        select_texts(docs, pack_row())
        .drop("text")
        .join(_cluster_near_duplicates(select_texts(docs), method), "doc_id", "anti")
    )
    return restore_rows(first_per_key(representatives, ["doc_id"], ["row.text"]))
