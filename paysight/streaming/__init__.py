"""Structured Streaming jobs that keep reports current as payments arrive."""
