"""Deterministic prediction and recommendation models."""
