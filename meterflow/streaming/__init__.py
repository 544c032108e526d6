"""Incremental jobs on Structured Streaming: feed scans, state ingest, continuous refresh."""
