"""Batch jobs. Each reads its inputs and writes its outputs without loading the same data twice."""
