"""Readers and writers for raw logs, CSV tables and versioned tables."""
