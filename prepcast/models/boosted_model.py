"""Convert tree node arrays to a Spark ML model, which can only be constructed by loading its persisted format."""

import json
import time
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, when

from prepcast.functions.values import build_struct
from prepcast.models.thresholds import Thresholds
from prepcast.models.tree_nodes import LEAF
from prepcast.sources.scratch import temporary_folder
from prepcast.sources.tables import create_small_df


def _build_node_table(
    spark: SparkSession, trees: Sequence[np.ndarray], thresholds: Thresholds
) -> DataFrame:
    """Build Spark ML's node table. Inputs (``tree_feature_values``) are sign-flipped; values <= threshold go left."""
    nodes = np.concatenate(trees)
    sizes = [len(tree) for tree in trees]
    is_leaf = nodes["code"] == LEAF
    sides, levels = (
        np.append(values, 0)[nodes["code"]]
        for values in (thresholds.sides, thresholds.levels)
    )
    is_negative = sides % 2 == 1
    split_columns = {
        "feature": sides // 2,
        "left": np.where(is_negative, nodes["no"], nodes["yes"]),
        "right": np.where(is_negative, nodes["yes"], nodes["no"]),
    }
    columns = {
        "treeID": np.repeat(np.arange(len(trees), dtype=np.int32), sizes),
        "id": np.concatenate([np.arange(size, dtype=np.int32) for size in sizes]),
        "orders": nodes["orders"].copy(),
        "seconds": nodes["seconds"].copy(),
        "gain": np.where(is_leaf, -1.0, nodes["gain"] / np.maximum(nodes["orders"], 1)),
        "cut": np.where(is_negative, np.nextafter(levels, 0), -levels),
        **{
            name: np.where(is_leaf, -1, values).astype(np.int32)
            for name, values in split_columns.items()
        },
    }
    orders = col("orders")
    seconds = col("seconds")
    nan_placeholder = lit(float("nan"))
    threshold = when(col("left") < 0, array()).otherwise(array("cut"))
    node = build_struct(
        id=col("id"),
        prediction=seconds,
        impurity=nan_placeholder,
        impurityStats=array(orders.cast("double"), orders * seconds, nan_placeholder),
        rawCount=orders,
        gain=col("gain"),
        leftChild=col("left"),
        rightChild=col("right"),
        split=build_struct(
            featureIndex=col("feature"),
            leftCategoriesOrThreshold=threshold,
            numCategories=lit(-1),
        ),
    )
    return (
        spark.createDataFrame(pa.table(columns))
        .repartition(1)
        .select("treeID", node.alias("nodeData"))
    )


def as_model(
    spark: SparkSession,
    estimator: GBTRegressor,
    trees: Sequence[np.ndarray],
    weights: Sequence[float],
    thresholds: Thresholds,
    n_features: int,
) -> GBTRegressionModel:
    """Build a model with the params of ``estimator`` that predicts, saves and loads like one fitted by Spark ML."""

    def metadata_json(name: str, params: dict, **extra: int) -> str:
        return json.dumps(
            {
                "class": f"org.apache.spark.ml.regression.{name}",
                **header,
                "paramMap": params,
                **extra,
            }
        )

    header = {
        "timestamp": int(1000 * time.time()),
        "sparkVersion": spark.version,
        "uid": estimator.uid,
    }
    header["defaultParamMap"] = {}
    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    model_metadata = metadata_json(
        "GBTRegressionModel", params, numFeatures=n_features, numTrees=len(trees)
    )
    tree_metadata = [
        (i, metadata_json("DecisionTreeRegressionModel", {}), weight)
        for i, weight in enumerate(weights)
    ]
    with temporary_folder(spark, "trees") as folder:
        create_small_df(spark, [(model_metadata,)], "value STRING").write.text(
            (folder / "metadata").path
        )
        tree_metadata_df = create_small_df(
            spark, tree_metadata, "treeID INT, metadata STRING, weights DOUBLE"
        )
        (folder / "treesMetadata").write_table(tree_metadata_df.coalesce(1))
        (folder / "data").write_table(_build_node_table(spark, trees, thresholds))
        return GBTRegressionModel.load(folder.path)
