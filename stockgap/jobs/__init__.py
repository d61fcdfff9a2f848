"""Idempotent batch jobs that keep stored tables up to date and are safe to rerun or restart."""
