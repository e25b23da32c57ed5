"""Structured Streaming jobs: file ingestion and change apply."""
