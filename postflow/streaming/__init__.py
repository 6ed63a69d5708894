"""Structured Streaming jobs.

Each job takes a `Progress` and returns the running query. All jobs resume after a restart
without losing or duplicating rows, and none drops late data.
"""
