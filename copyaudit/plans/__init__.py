"""Reconciliation jobs over the retail tables, each returning a DataFrame."""
