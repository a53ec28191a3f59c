"""Models trained on the exports to prioritize manual review."""
