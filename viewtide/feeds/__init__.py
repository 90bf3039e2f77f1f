"""Parsing, validation, flattening and comment sentiment scoring for raw API responses."""
