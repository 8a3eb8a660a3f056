"""Input preparation for training and scoring boosted trees."""

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, nanvl, transform

from prepcast.features.scaling import RAW_FEATURES_COL, Scaler
from prepcast.functions.vectors import double_array_literal
from prepcast.sources.schemas import LABEL_COL
from prepcast.sources.scratch import checkpoint

TREE_FEATURES = "_tree_features"

_ROWS_PER_SQUARED_PARTITION = 2_500
_MAX_PARTITION_ROWS = 500_000


def tree_feature_values(scaler: Scaler) -> Column:
    """Return the negated features as an array, imputing missing values with the training mean first.

    Neither negation nor standardisation changes which splits are possible. However, Spark ML picks split candidates
    in ascending order, and after a long run of zeros it would use nearly all of them on the next few values. Sorting
    the zeros last gives evenly spaced quantiles, as intended.
    """
    means = double_array_literal(scaler.means)
    return transform(
        vector_to_array(col(RAW_FEATURES_COL)),
        lambda value, i: 0.0 - nanvl(value, means[i]),
    )


def with_tree_features(df: DataFrame, scaler: Scaler) -> DataFrame:
    """Add ``tree_feature_values`` as a dense vector, which avoids a sparse index search at each tree node."""
    return df.withColumn(TREE_FEATURES, array_to_vector(tree_feature_values(scaler)))


def _with_sparse_features(df: DataFrame, scaler: Scaler) -> DataFrame:
    """Add ``tree_feature_values`` as a vector, using ``VectorAssembler`` to make it sparse again."""
    imputed = array_to_vector(tree_feature_values(scaler)).alias(
        "_filled", metadata={"ml_attr": {"num_attrs": scaler.width}}
    )
    assembler = VectorAssembler(inputCols=["_filled"], outputCol=TREE_FEATURES)
    return (
        assembler.transform(df.select("*", imputed))
        .drop("_filled")
        .withMetadata(TREE_FEATURES, {})
    )


def choose_partition_count(n_rows: int) -> int:
    """Return the number of partitions to train on.

    Every partition shuffles a full set of histograms per tree level, so the count scales with the square root of the
    row count until a partition would no longer fit in a task's share of the cache.
    """
    sqrt_partitions = math.sqrt(n_rows / _ROWS_PER_SQUARED_PARTITION)
    return math.ceil(max(2, sqrt_partitions, n_rows / _MAX_PARTITION_ROWS))


def repartition_deterministically(train_df: DataFrame, scaler: Scaler) -> DataFrame:
    """Repartition, sort and checkpoint the training rows so that their layout depends only on the data.

    Spark ML samples by partition and row position, so this gives the same model on any cluster. Sorting also
    improves locality, as adjacent rows update the same nodes. The checkpoint preserves the layout if an executor
    is lost, and truncates the lineage that each of a fit's many jobs would otherwise serialise.
    """
    partitioned_df = train_df.repartition(
        choose_partition_count(scaler.n_rows), "order_id"
    )
    sorted_df = partitioned_df.sortWithinPartitions("kitchen_id", LABEL_COL, "order_id")
    return checkpoint(
        _with_sparse_features(sorted_df, scaler).select(LABEL_COL, TREE_FEATURES)
    )
