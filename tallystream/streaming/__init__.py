"""Structured Streaming jobs: the restartable counter and the stateless ingest/export streams."""

__all__ = []
