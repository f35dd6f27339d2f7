"""Reading the raw tables, landing extracts, and writing stages, files and tables."""
