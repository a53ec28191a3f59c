"""Structured Streaming jobs that incrementally update stored tables as exports arrive.

Exports can arrive weeks late and must still be processed, so these jobs set no watermark and never
evict state.
"""
