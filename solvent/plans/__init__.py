"""Whole jobs that read inputs, run operators and write published tables."""
