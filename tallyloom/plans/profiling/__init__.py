"""Profile the exports' columns, keys and relationships to assess data quality before use."""
