"""Structured Streaming jobs: exactly-once line ingest and the live chamber table."""
