"""Activations, normalisations and distances."""
