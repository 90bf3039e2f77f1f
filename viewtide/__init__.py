"""Trending-video analytics on Spark: poll ingest, backfill, labelled features and reports."""

__version__ = "0.1.0"
