"""Incremental jobs with restart-safe progress tracking."""
