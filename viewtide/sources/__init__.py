"""Readers and writers: input tables, CSV exports, the store, batch tables and scratch space."""
