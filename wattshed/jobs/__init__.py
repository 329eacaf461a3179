"""Batch jobs that maintain the store's tables. Each is safe to rerun after a failure."""
