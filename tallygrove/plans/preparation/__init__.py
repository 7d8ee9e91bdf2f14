"""Batching, resampling, scaling, imputation and encoding."""
