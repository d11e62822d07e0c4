"""Structured Streaming jobs: ingestion, batching, tokenizing and scoring."""
