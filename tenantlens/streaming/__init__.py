"""Structured Streaming versions of the ingest jobs, restartable from their checkpoints."""
