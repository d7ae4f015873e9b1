"""Incremental jobs: Structured Streaming queries with restartable checkpoints and idempotent sinks."""
