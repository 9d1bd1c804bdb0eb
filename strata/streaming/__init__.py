"""Structured Streaming jobs: incremental ingest and per-batch table maintenance."""
