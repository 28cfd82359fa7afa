"""Export schemas, validation rules, and readers for Parquet, CSV files and CSV lines."""
