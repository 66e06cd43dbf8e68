"""Estimators that are fitted with Spark jobs and can be saved as tables."""
