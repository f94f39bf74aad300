"""Structured Streaming jobs: ingest, refinement, scoring and live aggregates."""
