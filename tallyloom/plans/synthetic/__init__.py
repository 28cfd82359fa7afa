"""Synthetic dirty data at any scale, for testing cleaning rules and for load tests."""
