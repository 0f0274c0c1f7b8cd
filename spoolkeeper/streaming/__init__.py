"""Streaming of the spoolkeeper archiver."""
