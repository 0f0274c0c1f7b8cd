"""Plans of the spoolkeeper archiver."""
