"""Data quality checks on the raw and fact tables, and gate event diagnostics."""
