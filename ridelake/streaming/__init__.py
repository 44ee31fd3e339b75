"""Structured Streaming jobs: rides and landing files processed as they arrive."""
