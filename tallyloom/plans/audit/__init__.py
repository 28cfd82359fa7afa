"""Audit trail of values changed by cleaning, rejected rows and revenue reconciliation."""
