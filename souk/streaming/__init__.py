"""Continuous forms of the jobs: file streams, checkpoints, idempotent sinks."""
