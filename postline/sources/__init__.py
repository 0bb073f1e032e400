"""Batch and streaming readers for the bus, the layers and the side tables."""
