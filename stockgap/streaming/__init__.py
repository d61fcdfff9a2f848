"""Structured Streaming jobs that incrementally update stored tables as source rows arrive.

Rows can arrive out of order and arbitrarily late, so no watermark could safely evict state.
Each job therefore stores pre-aggregated state in Parquet, and a micro-batch reads back only the
dates and code buckets it affects. Batches are idempotent, so replaying one does not change the
result. A job's number of ``buckets`` is fixed on its first run (see ``stockgap.sinks.buckets``).
"""
