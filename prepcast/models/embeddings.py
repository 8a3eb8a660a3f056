"""Item embeddings from basket co-occurrence: items ordered in similar baskets get similar vectors.

Vectors are initialised randomly. Each step averages item vectors per basket, then basket vectors per item
(the propagation method of Rychalska et al., 2021). Baskets are partitioned into blocks of bounded size. A block
receives each of its item vectors once and returns one partial sum per item, so basket vectors are never
shuffled, and neither item pairs nor the full embedding table are ever collected in one place.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    lit,
    sequence,
    size,
    spark_partition_id,
    sqrt,
    transform,
    xxhash64,
    zip_with,
)

from prepcast.config import SEED
from prepcast.errors import InputError
from prepcast.functions.vectors import array_sum, double_array_literal
from prepcast.operators.baskets import aggregate_baskets, count_orders_per_item
from prepcast.operators.lookups import LookupTable
from prepcast.operators.ordering import top_rows
from prepcast.sources.scratch import materialize

EMBEDDING_DIM = 32

# Fewer steps leave initialisation noise; more steps over-smooth, making items on the same menu indistinguishable.
PROPAGATION_STEPS = 5

# Upper bound on the average number of (basket, item) entries per block.
BLOCK_MEMBERS = 1_000_000


def _build_block_index(block: pa.Table) -> pa.Table:
    """Build a block's inverted index from item to basket indices (``baskets``) and order counts (``ordered``)."""
    baskets = block["basket"].combine_chunks()
    items = baskets.flatten().dictionary_encode()
    basket_ids = baskets.value_parent_indices().to_numpy()[
        np.argsort(items.indices.to_numpy(), kind="stable")
    ]
    offsets = np.append(0, np.cumsum(np.bincount(items.indices))).astype(np.int32)
    columns = {
        "block": pa.repeat(block["block"][0], len(items.dictionary)),
        "item": items.dictionary,
        "baskets": pa.ListArray.from_arrays(offsets, basket_ids.astype(np.int32)),
        "ordered": pa.ListArray.from_arrays(offsets, block["n"].to_numpy()[basket_ids]),
    }
    return pa.table(columns)


def _partition_baskets(baskets: DataFrame) -> tuple[DataFrame, int]:
    """Return indexed blocks and their count. Range partitioning groups similar baskets, so blocks have few items."""
    n_entries = baskets.agg(F.sum(size("basket"))).first()[0] or 0
    n_blocks = max(
        baskets.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_entries / BLOCK_MEMBERS),
    )
    partitioned = (
        baskets.filter(size("basket") > 0)
        .select("basket", "n")
        .repartitionByRange(n_blocks, "basket")
    )
    by_block = partitioned.withColumn("block", spark_partition_id()).groupBy("block")
    schema = "block int, item string, baskets array<int>, ordered array<long>"
    return materialize(by_block.applyInArrow(_build_block_index, schema)), n_blocks


def _propagate(block: pa.Table) -> pa.Table:
    """For each item in a block, sum the mean vectors of its baskets, weighted by order count."""
    baskets, order_counts, vectors = (
        block[name].combine_chunks() for name in ("baskets", "ordered", "vector")
    )
    item_ids = baskets.value_parent_indices().to_numpy()
    basket_ids = baskets.flatten().to_numpy().astype(np.intp)
    # Downweight frequent items such as drinks and cutlery, which co-occur with everything and carry little signal.
    weights = (1 / np.sqrt(block["n_orders"].to_numpy()))[item_ids]
    scale = (
        order_counts.flatten().to_numpy() / np.bincount(basket_ids, weights)[basket_ids]
    )
    dims = vectors.flatten().to_numpy().reshape(len(block), -1).T.copy()
    sums = [
        np.bincount(
            item_ids,
            scale * np.bincount(basket_ids, weights * dim[item_ids])[basket_ids],
        )
        for dim in dims
    ]
    vector_sums = pa.FixedSizeListArray.from_arrays(
        np.column_stack(sums).ravel(), len(dims)
    ).cast(vectors.type)
    return block.select(["item", "n_orders"]).append_column("vector", vector_sums)


def _normalise_vectors(items: DataFrame) -> DataFrame:
    norm = sqrt(array_sum(transform("vector", lambda value: value * value)))
    unit_vector = transform("vector", lambda value: value / col("length"))
    return materialize(
        items.withColumn("length", norm).select(
            "item", "n_orders", unit_vector.alias("vector")
        )
    )


def learn_item_vectors(
    orders: DataFrame,
    dimensions: int = EMBEDDING_DIM,
    steps: int = PROPAGATION_STEPS,
    seed: int = SEED,
) -> DataFrame:
    """Return ``n_orders`` and an L2-normalised embedding ``vector`` for every item, with no minimum frequency."""
    baskets = aggregate_baskets(orders)
    blocks, n_blocks = _partition_baskets(baskets)
    dims = sequence(lit(1), lit(dimensions))
    initial_vector = transform(
        dims, lambda dim: xxhash64(lit(seed), "item", dim).cast("double")
    )
    vectors = _normalise_vectors(
        count_orders_per_item(baskets).withColumn("vector", initial_vector)
    )
    vector_sum = array(*(F.sum(col("vector")[i]) for i in range(dimensions))).alias(
        "vector"
    )
    for _ in range(steps):
        vectors = _normalise_vectors(
            LookupTable(vectors, ["item"], "n_orders")
            .attach(blocks, salt_by=["block"], how="inner")
            .repartition(n_blocks, "block")
            .groupBy("block")
            .applyInArrow(
                _propagate, "item string, n_orders long, vector array<double>"
            )
            .groupBy("item", "n_orders")
            .agg(vector_sum)
        )
    return vectors


def similar_items(vectors: DataFrame, item: str, top: int = 10) -> DataFrame:
    """Return the ``top`` nearest neighbours of ``item`` by cosine ``similarity``."""
    query_row = vectors.filter(col("item") == item).first()
    if query_row is None:
        raise InputError(f"there is no vector for {item!r}")
    products = zip_with(
        "vector",
        double_array_literal(query_row.vector),
        lambda left, right: left * right,
    )
    candidates = vectors.filter(col("item") != item).select(
        "item", array_sum(products).alias("similarity")
    )
    return top_rows(candidates, [desc("similarity"), "item"], top)
