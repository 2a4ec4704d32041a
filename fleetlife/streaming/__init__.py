"""Structured Streaming jobs: continuous ingestion and scoring of arriving files."""
