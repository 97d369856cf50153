"""Structured Streaming jobs: exactly-once ingestion with quarantine, running
per-admission item counts, and an incrementally maintained header catalog."""
