"""Ingest of raw report files as they arrive, with Structured Streaming."""
