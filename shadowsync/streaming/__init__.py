"""Structured Streaming jobs: replication, watermarks and scheduled verification."""
