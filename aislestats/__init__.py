"""Spark jobs for retail category analytics on nested web analytics events."""

__version__ = "0.1.0"
