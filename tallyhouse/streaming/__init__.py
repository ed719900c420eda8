"""Structured Streaming loads of the purchases feed."""
