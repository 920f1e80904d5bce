"""Structured Streaming forms of the jobs: ingest, admission, live monitoring."""
