"""Structured Streaming jobs: landing raw payloads, applying runs to history
and keeping the growth report current."""
