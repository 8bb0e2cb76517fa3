"""Structured Streaming jobs: the live rollups and the archive writer."""
