"""Structured Streaming jobs: file ingest and running totals with durable progress."""
