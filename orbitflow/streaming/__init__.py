"""Structured Streaming jobs over the detector topic and the run files."""
