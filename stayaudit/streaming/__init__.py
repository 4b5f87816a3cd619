"""Structured Streaming jobs: topic ingest, quarantine, dedup, daily weather, gaps, merges, reports."""
