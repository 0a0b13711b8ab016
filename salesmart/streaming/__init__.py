"""Structured Streaming versions of the sales fact and the date dimension."""
