"""Structured Streaming jobs: ingest, upsert, running totals, reforecast, scoring."""
