"""Data quality checks for rows that pass cleaning but are still likely to be wrong."""
