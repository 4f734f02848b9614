"""Streaming jobs over arriving survey lines."""
