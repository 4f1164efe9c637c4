"""Readers for the two sides and writers for findings and job state."""
