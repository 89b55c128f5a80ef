"""Structured Streaming jobs: ingest chain, map refresh, windows, dedup and state."""
