"""Sinks: plain Parquet tables with idempotent writes, so reruns and retries add no duplicates."""
