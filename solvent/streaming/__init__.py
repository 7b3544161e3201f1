"""Continuous classification of arriving premium extracts."""
