"""Incremental model training, one chunk at a time."""
