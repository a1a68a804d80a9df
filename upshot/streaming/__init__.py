"""Structured Streaming jobs: clean records as files land, keep arm summaries, score units."""
