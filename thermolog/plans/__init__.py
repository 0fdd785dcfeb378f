"""Whole jobs: each reads its inputs, composes operators and returns a DataFrame."""
