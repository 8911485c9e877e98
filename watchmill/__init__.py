"""Viewing-log analytics for TV set-top boxes on PySpark."""

__version__ = "0.1.0"
