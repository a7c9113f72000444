"""Data quality checks and reports for source data."""
