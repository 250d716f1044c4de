"""Batch jobs. Each takes paths or DataFrames, runs operators and writes its tables and reports."""
