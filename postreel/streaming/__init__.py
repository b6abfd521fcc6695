"""Structured Streaming jobs: incremental archive ingestion and fetch planning."""
