"""Tests for the number of Spark jobs run by a hyperparameter search trial."""

from prepcast.models.trees import Boosted
from tests.tree_examples import make_numeric_examples


def test_trial_fit_on_small_dataset_avoids_one_job_per_tree_level(spark):
    examples = make_numeric_examples(spark)
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "trial")
    try:
        model = Boosted(n_trees=100, max_depth=5).trial_fit(examples)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert model.trees.getNumTrees == 100
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("trial")) < 40
