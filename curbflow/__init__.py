"""Bronze, silver and gold tables for city trip records, with data quality checks and analytics."""

__version__ = "0.1.0"
