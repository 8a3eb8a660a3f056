"""Item-level queries over the clean orders."""

from pyspark.sql import DataFrame, SparkSession

from prepcast.models.embeddings import learn_item_vectors
from prepcast.operators import baskets, sketches
from prepcast.plans.inputs import load_clean_history


def top_items(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Return the most ordered items with their occurrence and distinct order counts."""
    return baskets.get_top_items(load_clean_history(spark, data_dir), top)


def approx_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which items account for at least 0.5% of item occurrences, without counting every item."""
    return sketches.estimate_frequent_items(load_clean_history(spark, data_dir))


def prep_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean preparation time of the orders containing each item."""
    return baskets.prep_time_by_item(load_clean_history(spark, data_dir))


def item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the co-occurrence count and lift for each item pair."""
    return baskets.count_pairs(load_clean_history(spark, data_dir))


def frequent_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all frequent itemsets with their mean preparation time."""
    return baskets.find_frequent_itemsets(load_clean_history(spark, data_dir))


def item_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a unit-length embedding for each item, so items that appear in similar baskets have similar vectors."""
    return learn_item_vectors(load_clean_history(spark, data_dir))
