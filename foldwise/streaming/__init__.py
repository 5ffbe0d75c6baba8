"""Incremental jobs on Structured Streaming: online era scoring, history refresh
and per-arm bandit state."""
