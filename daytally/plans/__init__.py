"""Batch jobs composed from operators, quality gates and stored tables."""
