"""Batch job entry points that take input paths and an output directory."""
