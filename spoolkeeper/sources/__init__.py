"""Sources of the spoolkeeper archiver."""
