"""Structured Streaming jobs over the live measurement feed and label corrections."""
