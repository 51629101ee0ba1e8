"""Churn prediction on Spark: prepare, train, tune, score, monitor and promote."""

__version__ = "0.1.0"
