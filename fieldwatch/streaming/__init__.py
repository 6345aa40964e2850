"""Structured Streaming queries: alerting, archiving, live counts, dedup, windows."""
