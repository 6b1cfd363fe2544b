"""Data sources and sinks: input folders, stored tables, CSV files and SQL databases."""
