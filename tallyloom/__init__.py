"""Tallyloom: clean, reconcile and audit the separately exported tables of a shop with Spark."""

__version__ = "0.1.0"
