"""Structured Streaming sources, stateful metrics and sinks."""
