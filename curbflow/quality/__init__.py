"""Data quality checks for source files, rows dropped during cleaning and the stored layers."""
