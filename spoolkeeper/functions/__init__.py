"""Functions of the spoolkeeper archiver."""
