"""Structured Streaming jobs that resume from their checkpoints and never drop late data."""
