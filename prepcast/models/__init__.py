"""Learners, fitted models, hyperparameter tuning, explainability and model versioning."""
