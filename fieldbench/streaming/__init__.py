"""Structured Streaming jobs. Each processes all available data and stops; rerun it to resume from its checkpoint."""
