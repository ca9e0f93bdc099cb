"""Preparing text and vector collections for language-model training, on Spark."""
