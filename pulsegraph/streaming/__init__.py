"""Structured Streaming jobs that keep the view tables current as dumps land."""
