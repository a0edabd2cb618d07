"""Similarity joins and clustering for names."""
