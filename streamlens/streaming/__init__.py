"""Structured Streaming forms of the jobs: stateful flags, idempotent batch sinks."""
