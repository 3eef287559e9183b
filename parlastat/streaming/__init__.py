"""Incremental counters and deduplication over arriving log rows."""
