"""Structured Streaming: feed landing and quarantine, watermarked deduplication, windows, joins and track state."""
