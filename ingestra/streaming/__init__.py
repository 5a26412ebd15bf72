"""Structured Streaming jobs: continuous ingestion and traffic monitors."""
