"""Data sources and sinks: source tables, monthly files, the Parquet warehouse and JDBC."""
