"""Structured Streaming jobs over arriving ratings, files and logs."""
