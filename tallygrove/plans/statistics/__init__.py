"""Descriptive statistics of tables."""
