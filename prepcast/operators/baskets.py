"""Market basket analysis: item frequencies, co-occurrence and frequent itemsets."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    get,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    transform,
)

from prepcast.operators.lookups import LookupTable
from prepcast.operators.ordering import top_rows
from prepcast.sources.schemas import LABEL_COL
from prepcast.sources.scratch import materialize, materialize_with_id

# A frequent itemset appears in at least MIN_SUPPORT_COUNT orders and at least 1 / MIN_SUPPORT_DENOMINATOR of all orders.
MIN_SUPPORT_COUNT = 5
MIN_SUPPORT_DENOMINATOR = 1000

# Item pairs of a large order are processed in square tiles with this many items per side.
_TILE_SIZE = 32


def _sorted_distinct_items() -> Column:
    """Return an order's distinct items, sorted."""
    return sort_array(array_distinct("items"))


def _slice_after(array_col: str, index: Column) -> Column:
    """Return the array elements after the 0-based ``index``."""
    return F.slice(array_col, index + 2, size(array_col))


def count_items(orders: DataFrame) -> DataFrame:
    """Count each item with repeats (``n_occurrences``) and without (``n_orders``). Only partial counts are shuffled."""
    # In a sorted array, an item's first occurrence is the one that differs from the previous element.
    is_first_occurrence = ~col("item").eqNullSafe(get("sorted", col("at") - 1))
    return (
        orders.select(sort_array("items").alias("sorted"))
        .select("sorted", posexplode_outer("sorted").alias("at", "item"))
        .groupBy("item")
        .agg(
            count("item").alias("n_occurrences"),
            count_if(is_first_occurrence).alias("n_orders"),
        )
        .filter(col("n_occurrences") > 0)
    )


def get_top_items(orders: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` items by occurrences, with their ``position``. Ties are broken by name, ascending."""
    return top_rows(count_items(orders), [desc("n_occurrences"), "item"], top_n)


def prep_time_by_item(orders: DataFrame) -> DataFrame:
    """Return the count and mean preparation time of the orders containing each item, ignoring quantity."""
    return (
        orders.select(LABEL_COL, explode(array_distinct("items")).alias("item"))
        .groupBy("item")
        .agg(count("*").alias("n_orders"), avg(LABEL_COL).alias("mean_seconds"))
    )


def aggregate_baskets(orders: DataFrame) -> DataFrame:
    """Materialize one row per distinct basket, with an ``id``, order count ``n`` and total ``seconds``."""
    aggs = [count("*").alias("n"), F.sum(LABEL_COL).alias("seconds")]
    return materialize_with_id(
        orders.groupBy(_sorted_distinct_items().alias("basket")).agg(*aggs)
    )


def count_orders_per_item(baskets: DataFrame) -> DataFrame:
    return (
        baskets.select(explode("basket").alias("item"), "n")
        .groupBy("item")
        .agg(F.sum("n").alias("n_orders"))
    )


def _order_count(baskets: DataFrame) -> int:
    return baskets.agg(F.sum("n")).first()[0] or 0


def _build_pair_tiles(baskets: DataFrame) -> DataFrame:
    """Split baskets into bounded ``left`` and ``right`` arrays that cover every item pair, with order count ``n``."""
    is_small = size("basket") <= _TILE_SIZE
    small_basket_tiles = baskets.filter(is_small).select(
        col("basket").alias("left"), col("basket").alias("right"), "n"
    )
    slice_starts = sequence(lit(1), size("basket"), lit(_TILE_SIZE))
    return small_basket_tiles.union(
        baskets.filter(~is_small)
        .select(
            "n",
            transform(
                slice_starts, lambda start: F.slice("basket", start, _TILE_SIZE)
            ).alias("strips"),
        )
        .select("n", "strips", posexplode_outer("strips").alias("at", "left"))
        .select(
            "n", "left", explode(_slice_after("strips", col("at") - 1)).alias("right")
        )
        .groupBy("left", "right")
        .agg(F.sum("n"))
    )


def count_pairs(orders: DataFrame) -> DataFrame:
    """Return the order count and ``lift`` (observed over expected count) of each co-occurring item pair.

    Identical baskets are merged first. Large baskets are split into tiles that are shuffled before being
    exploded, so that the pairs of a catering order are distributed across many tasks.
    """
    baskets = aggregate_baskets(orders)
    pairs = (
        _build_pair_tiles(baskets)
        .select("n", explode("left").alias("item_a"), "right")
        .select("n", "item_a", explode("right").alias("item_b"))
        .filter(col("item_a") < col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.sum("n").alias("together"))
    )
    item_counts = LookupTable(
        materialize(count_orders_per_item(baskets)), ["item"], "n_orders"
    )
    for item_col in ("item_a", "item_b"):
        joined = item_counts.attach(
            pairs.withColumn("item", col(item_col)), salt_by=["item_a", "item_b"]
        )
        pairs = joined.withColumnRenamed("n_orders", f"with_{item_col}")
    support_product = col("with_item_a").cast("double") * col("with_item_b")
    lift = col("together") * float(_order_count(baskets)) / support_product
    return pairs.select(
        "item_a", "item_b", col("together").alias("n_orders"), lift.alias("lift")
    )


def find_frequent_itemsets(
    orders: DataFrame,
    min_orders: int = MIN_SUPPORT_COUNT,
    one_in: int = MIN_SUPPORT_DENOMINATOR,
) -> DataFrame:
    """Find frequent itemsets of any size, with their exact order count and mean preparation time.

    Itemsets grow by one item per pass. A branch pairs a frequent prefix with the basket suffix that could
    still extend it. An item that fails to extend an itemset is pruned from its supersets, and identical
    branches are merged, so the cost scales with the frequent itemsets rather than every subset of an order.
    """
    baskets = aggregate_baskets(orders)
    min_support = max(min_orders, -(-_order_count(baskets) // one_in))
    branches = baskets.withColumn("items", array().cast("array<string>"))
    levels = []
    while not levels or not branches.isEmpty():
        extensions = branches.select(
            "id", "items", "n", "seconds", explode("basket").alias("item")
        )
        levels.append(
            materialize(
                extensions.groupBy("items", "item")
                .agg(
                    F.sum("n").alias("n_orders"),
                    F.sum("seconds").alias("total_seconds"),
                )
                .filter(col("n_orders") >= min_support)
            )
        )
        frequent_itemsets = LookupTable(levels[-1], ["items", "item"], "n_orders")
        branches = _extend_branches(
            frequent_itemsets.attach(extensions, salt_by=["id"], how="inner")
        )
    itemset = array_append("items", col("item"))
    mean_seconds = col("total_seconds") / col("n_orders")
    return reduce(DataFrame.unionByName, levels).select(
        itemset.alias("items"),
        size(itemset).alias("set_size"),
        "n_orders",
        mean_seconds.alias("mean_seconds"),
    )


def _extend_branches(extensions: DataFrame) -> DataFrame:
    """Turn each frequent extension into a branch whose candidate items are its later siblings."""
    return materialize_with_id(
        extensions.groupBy("id", "items", "n", "seconds")
        .agg(sort_array(collect_list("item")).alias("siblings"))
        .select(
            "items",
            "n",
            "seconds",
            "siblings",
            posexplode("siblings").alias("at", "item"),
        )
        .filter(col("at") + 1 < size("siblings"))
        .groupBy(
            array_append("items", col("item")).alias("items"),
            _slice_after("siblings", col("at")).alias("basket"),
        )
        .agg(F.sum("n").alias("n"), F.sum("seconds").alias("seconds"))
    )
