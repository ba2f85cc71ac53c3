"""Structured Streaming forms of the trip analyses, restartable from their checkpoints."""
