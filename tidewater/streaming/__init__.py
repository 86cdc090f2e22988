"""Operators kept up to date over a stream of files (Structured Streaming)."""
