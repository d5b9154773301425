"""Structured Streaming jobs: incremental versions of jobs whose input keeps arriving."""
