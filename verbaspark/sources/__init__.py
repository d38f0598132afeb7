"""Reading the raw tables and CSV files."""
