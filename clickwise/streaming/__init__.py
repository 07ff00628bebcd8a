"""Structured Streaming forms of the jobs, restartable from their checkpoints."""
