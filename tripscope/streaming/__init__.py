"""Structured Streaming versions of the ingest, zone count and idle-gap jobs."""
