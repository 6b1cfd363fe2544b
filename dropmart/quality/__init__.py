"""Data quality checks on the feeds and raw logs, for warehouse operators and data producers."""
