"""Sync a fleet of store databases to a reporting warehouse using Spark."""

__version__ = "0.1.0"
