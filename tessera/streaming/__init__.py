"""Structured Streaming jobs: keyed state, stream runs to completion, restarts."""
