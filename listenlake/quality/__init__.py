"""Data quality checks, load audits and monitoring over time."""
