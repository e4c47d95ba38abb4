"""Jobs that read the raw tables from a folder, run operators and store results."""
