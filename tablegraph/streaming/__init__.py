"""Streaming refresh of graph datasets from a change feed."""
