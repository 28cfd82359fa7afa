"""Reconcile orders with their items, payments, customers and products."""
