"""Structured Streaming jobs: running totals, late-row allowance, reply ingestion."""
