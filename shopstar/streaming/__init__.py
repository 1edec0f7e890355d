"""Structured Streaming ingestion of pageview export files."""
