"""Restartable streaming jobs with idempotent writes, so retried batches take effect exactly once."""
