"""Structured Streaming jobs: the detector, sinks and offset tracking."""
