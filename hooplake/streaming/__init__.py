"""Structured Streaming implementations of the ingestion jobs and season tables."""
