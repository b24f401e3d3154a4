"""Data quality checks for tracking issues that distort the reports."""
