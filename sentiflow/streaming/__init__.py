"""Structured Streaming jobs: running word counts and stream scoring."""
