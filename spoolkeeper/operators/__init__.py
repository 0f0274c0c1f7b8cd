"""Operators of the spoolkeeper archiver."""
