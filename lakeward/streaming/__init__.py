"""Structured Streaming jobs over change feeds (bucket events, curation edits)."""
