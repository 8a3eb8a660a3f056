"""Connected components of a document graph, computed with joins and min aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from prepcast.sources.scratch import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``doc_id`` in a two-column edge list to its ``class_id``, the smallest id in its component.

    The smallest id of each component is omitted from the result. In each iteration, a node's smallest neighbour
    becomes its parent, inherits the node's other edges to smaller ids, and is in turn replaced by its own parent.
    Path lengths halve until every component is a star. Parents are materialized so that adaptive query execution
    can split the skewed join caused by a very large star.
    """
    edges = pairs.select(
        least(*pairs.columns).alias("low"), greatest(*pairs.columns).alias("high")
    )
    edges = edges.filter(col("low") < col("high"))
    while True:
        parents = materialize(edges.groupBy("high").agg(F.min("low").alias("parent")))
        is_parent_edge = col("low") == col("parent")
        endpoints = coalesce("above", "low"), when(
            is_parent_edge, col("high")
        ).otherwise(col("parent"))
        edges = materialize(
            edges.join(parents, "high")
            .join(parents.toDF("low", "above"), "low", "left")
            .filter(endpoints[0] != endpoints[1])
            .groupBy(least(*endpoints).alias("low"), greatest(*endpoints).alias("high"))
            .agg(F.max(~is_parent_edge | col("above").isNotNull()).alias("moved"))
        )
        if edges.filter("moved").count() == 0:
            return edges.select(
                col("high").alias("doc_id"), col("low").alias("class_id")
            )
