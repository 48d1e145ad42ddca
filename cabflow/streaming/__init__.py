"""Structured Streaming jobs over monthly trip files as they land in a folder."""
