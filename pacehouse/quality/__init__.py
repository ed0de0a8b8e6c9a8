"""Pre-load data quality checks and audits of stored data."""
