"""Structured Streaming jobs: the layered post pipeline and dashboard feeds."""
