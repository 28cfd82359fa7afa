"""Process deliveries of heterogeneous CSV files, stored one row per line in `export_lines`."""
