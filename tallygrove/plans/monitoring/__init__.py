"""Streaming statistics and model monitoring metrics."""
