"""Structured Streaming jobs: exactly-once request ingest and continuously upserted
(optionally scored) client profiles."""
