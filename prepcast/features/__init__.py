"""Feature extractors and the ``FeatureSet`` estimator that fits them and assembles model input."""
