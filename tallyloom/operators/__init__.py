"""Reusable DataFrame transformations. They take column names and have no retail-specific logic."""
