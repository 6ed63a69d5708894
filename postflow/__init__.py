"""Validate, archive, clean, load and audit social-media post records with Spark."""

__version__ = "0.1.0"
