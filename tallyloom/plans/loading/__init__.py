"""Validate and clean each export independently."""
