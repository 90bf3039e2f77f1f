"""Spark ML models trained on the labels and the corpus."""
