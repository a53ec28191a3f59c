"""Readers for exports, and writers for reports and stored tables."""
