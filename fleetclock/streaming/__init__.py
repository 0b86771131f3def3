"""Streaming and incremental jobs over arriving log and notification files."""
