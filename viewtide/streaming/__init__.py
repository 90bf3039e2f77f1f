"""Structured Streaming jobs.

Duplicates and late data can arrive days later and must still be processed, so no job uses a watermark.
State is retained indefinitely in RocksDB, and results do not depend on arrival order.
"""
