"""Persisted tables that are updated incrementally by merging batches of new rows."""
