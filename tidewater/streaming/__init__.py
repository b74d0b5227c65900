"""Structured Streaming plans: ingest, delivery, dedup and live rollups."""
