"""Table loading, typed extracts and idempotent sinks."""
