"""Structured Streaming jobs: file ingest and continuously updated aggregates."""
