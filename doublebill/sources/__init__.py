"""Readers and writers for input tables, raw CSV files, exports and job output directories."""
